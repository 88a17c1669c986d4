"""Trial logs of hyperparameter tuning: per-epoch metrics and per-trial parameter files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.functions.keys import trial_number
from shoal.functions.metrics import nan_to_null

TRIAL_KEYS = ["tune", "session", "trial_dir"]
EPOCH_KEYS = TRIAL_KEYS + ["training_iteration"]
METRICS = ["precision_b", "recall_b", "map50_b", "map50_95_b", "precision_m", "recall_m", "map50_m", "map50_95_m"]
LOSSES = ["box_loss", "seg_loss", "cls_loss", "lr", "time_this_iter_s"]

TRIAL_EPOCHS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TRIAL_KEYS]
    + [T.StructField("training_iteration", T.IntegerType()), T.StructField("logged_at", T.TimestampType()),
       T.StructField("time_this_iter_s", T.DoubleType())]
    + [T.StructField(m, T.DoubleType()) for m in METRICS]
    + [T.StructField(c, T.DoubleType()) for c in ("box_loss", "seg_loss", "cls_loss", "lr")]
)

TRIAL_PARAMS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRIAL_KEYS + ["params_json"]])

SEARCH_PARAMS = ["lr0", "lrf", "momentum", "weight_decay", "warmup_epochs", "warmup_momentum"]

PARAMS_FILE_SCHEMA = T.StructType(
    [T.StructField("data", T.StringType()), T.StructField("epochs", T.IntegerType()),
     T.StructField("batch", T.IntegerType()), T.StructField("optimizer", T.StringType())]
    + [T.StructField(p, T.DoubleType()) for p in SEARCH_PARAMS]
)


def clean_trial_epochs(raw: DataFrame) -> DataFrame:
    """One row per (tune, session, trial_dir, training_iteration), NaN as NULL, trial number parsed.

    Repeated deliveries are identical rows, so one copy per key is kept
    (a shuffle on the four keys, which spreads a hot tune over many tasks).
    Late rows are placed by their epoch, not their arrival.
    """
    return typed_trial_epochs(raw.dropDuplicates(EPOCH_KEYS))


def typed_trial_epochs(raw: DataFrame) -> DataFrame:
    """Like ``clean_trial_epochs`` with repeated deliveries left in.

    Enough for a greatest or smallest value, which copies can't change, and free of a shuffle.
    """
    return raw.select(
        *TRIAL_KEYS, trial_number(F.col("trial_dir")).alias("trial_number"), "training_iteration", "logged_at",
        *[nan_to_null(m).alias(m) for m in METRICS],
        *[nan_to_null(c).alias(c) for c in LOSSES],
    )


def parse_trial_params(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse each trial's parameter file.

    Returns (params, rejects). ``params`` has one row per file that is a valid
    JSON object, with the known fields (missing ones NULL, unknown ones such as
    notes ignored). ``rejects`` holds the keys of unreadable files and a reason.
    """
    parsed = raw.select(*TRIAL_KEYS, "params_json", F.try_parse_json("params_json").alias("_v"))
    is_object = F.col("_v").isNotNull() & F.schema_of_variant(F.col("_v")).startswith("OBJECT")
    good = parsed.where(is_object).select(
        *TRIAL_KEYS, trial_number(F.col("trial_dir")).alias("trial_number"),
        *[F.try_variant_get(F.col("_v"), f"$.{f.name}", f.dataType.simpleString()).alias(f.name)
          for f in PARAMS_FILE_SCHEMA.fields],
    )
    bad = parsed.where(~is_object).select(
        *TRIAL_KEYS, F.when(F.col("_v").isNull(), "invalid_json").otherwise("not_an_object").alias("reason"))
    return good, bad
