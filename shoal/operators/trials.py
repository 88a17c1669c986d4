"""Trial analytics: best epochs, leaderboards, narrowed search ranges and random search.

Per-group argmax steps use ``min`` over a struct key, with a map-side partial
step, instead of a window over all rows, so a tune that holds a large share of
all epoch rows is reduced before its shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.functions.keys import trial_id, trial_number, tune_key_parts
from shoal.functions.metrics import f1_score, nan_to_null
from shoal.operators.common import running_sums, with_global_ordinal
from shoal.session import materialize
from shoal.sources.trials import SEARCH_PARAMS, TRIAL_KEYS

# Bounds of the random search over the six training parameters.
SEARCH_SPACE = {
    "lr0": (0.0001, 0.01), "lrf": (0.01, 0.5), "momentum": (0.6, 0.98),
    "weight_decay": (0.0, 0.001), "warmup_epochs": (0.0, 5.0), "warmup_momentum": (0.0, 0.95),
}
# Clamps applied when a range is narrowed around the best trials.
NARROW_CLAMPS = {
    "lr0": (0.0005, 0.01), "lrf": (0.01, 0.5), "momentum": (0.6, 0.98),
    "weight_decay": (0.0, 0.001), "warmup_epochs": (0.0, 5.0), "warmup_momentum": (0.0, 0.95),
}


def argmin_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    """Per group of ``keys``, the ``cols`` of the row with the smallest ``order`` tuple.

    ``order`` fields must be non-null for the choice to be the intended one.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*[F.col(c) for c in cols]).alias("_p"))
    return df.groupBy(*keys).agg(F.min(packed).alias("_m")).select(*keys, "_m._p.*")


def _asc_nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.coalesce(F.col(c), F.lit(0))]


def latest_session(epochs: DataFrame) -> DataFrame:
    """Keep, per tune, only the rows of its greatest session name."""
    latest = epochs.groupBy("tune").agg(F.max("session").alias("session"))
    return epochs.join(latest, ["tune", "session"], "inner")


def best_epoch(epochs: DataFrame) -> DataFrame:
    """Per trial, the epoch with the greatest mask F1 (NULL when P+R is 0 or an input is NULL).

    NULL scores never win; ties go to the lowest training_iteration.
    """
    scored = epochs.withColumn("f1_m", f1_score("precision_m", "recall_m", on_zero=None))
    scored = scored.where(F.col("f1_m").isNotNull())
    cols = ["trial_number", "training_iteration", "f1_m", "map50_m", "map50_95_m", "precision_m", "recall_m"]
    return argmin_rows(scored, TRIAL_KEYS, [-F.col("f1_m"), F.col("training_iteration")], cols)


def top_trials(best: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` trials with the highest best-epoch F1 per (tune, session).

    Ties go to the lowest trial number, then trial folder. The ranking
    window is planned with a partial per-partition limit before its shuffle.
    """
    w = Window.partitionBy("tune", "session").orderBy(
        F.col("f1_m").desc(), F.col("trial_number").asc_nulls_last(), F.col("trial_dir").asc())
    ranked = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("tune", "session", "rank", "trial_dir", "trial_number", "training_iteration",
                         "f1_m", "map50_m", "map50_95_m")


def attach_params(ranked: DataFrame, params: DataFrame) -> DataFrame:
    """Left match ranked trials to their parsed parameters within the session."""
    p = params.select(*TRIAL_KEYS, F.lit(True).alias("_ok"), *SEARCH_PARAMS, "batch")
    out = ranked.join(p, TRIAL_KEYS, "left")
    return out.withColumn("params_ok", F.coalesce(F.col("_ok"), F.lit(False))).drop("_ok")


def trial_leaderboard(epochs: DataFrame, params: DataFrame, k: int = 2) -> DataFrame:
    """Latest session -> best epoch per trial -> top k trials -> their parameters."""
    return leaderboard(latest_session(epochs), params, k)


def leaderboard(latest: DataFrame, params: DataFrame, k: int = 2) -> DataFrame:
    """The top k trials of the epochs of latest sessions, with their parameters."""
    best = best_epoch(latest)
    board = attach_params(top_trials(best, k), params)
    return board.select("tune", "rank", "session", "trial_number", "training_iteration", "f1_m", "map50_m",
                        "map50_95_m", "params_ok", *SEARCH_PARAMS)


def leaderboard_wide(leaderboard: DataFrame, tune_manifests: DataFrame, epochs: DataFrame) -> DataFrame:
    """One row per tune with ranks 1 and 2 side by side (suffixes _1 and _2).

    Tunes are the manifests' case keys plus every tune with logs; a tune
    without scored trials keeps a row of NULLs. ``name`` is the model name of
    the tune's first manifest row (lowest manifest, then pos), else the key.
    """
    names = argmin_rows(tune_manifests, ["case_key"], [F.col("manifest"), F.col("pos")], ["model_name"])
    names = names.withColumnRenamed("case_key", "tune")
    tunes = tune_manifests.select(F.col("case_key").alias("tune")).union(epochs.select("tune")).distinct()
    metrics = ["f1_m", "map50_m", "map50_95_m"]
    wide = leaderboard.groupBy("tune").agg(
        *[F.max(F.when(F.col("rank") == r, F.col("trial_number"))).alias(f"trial_{r}") for r in (1, 2)],
        *[F.max(F.when(F.col("rank") == r, F.col(m))).alias(f"{m}_{r}") for m in metrics for r in (1, 2)],
    )
    out = tunes.join(names, "tune", "left").join(wide, "tune", "left")
    return out.select("tune", F.coalesce("model_name", "tune").alias("name"), "trial_1", "trial_2",
                      *[f"{m}_{r}" for m in metrics for r in (1, 2)])


def leaderboard_long(wide: DataFrame) -> DataFrame:
    """Ranks 1 and 2 of the wide leaderboard as two rows per tune, key split into parts."""
    metrics = ["f1_m", "map50_m", "map50_95_m"]
    cells = F.array(*[
        F.struct(F.lit(r).alias("rank"), F.col(f"trial_{r}").alias("trial_number"),
                 *[F.col(f"{m}_{r}").alias(m) for m in metrics]) for r in (1, 2)])
    long = wide.select("tune", F.inline(cells))
    parts = tune_key_parts(F.col("tune"))
    long = long.select("tune", "rank", parts["dataset"].alias("dataset"), parts["model"].alias("model"),
                       parts["optimizer"].alias("optimizer"), "trial_number", *metrics)
    long = with_global_ordinal(long, ["tune", "rank"], "row_number", start=1)
    return long.select("tune", "rank", "row_number", "dataset", "model", "optimizer", "trial_number", *metrics)


def parse_trial_keys(epochs: DataFrame) -> DataFrame:
    """Distinct (tune, trial_dir) with the tune key split from the right and the trial number."""
    parts = tune_key_parts(F.col("tune"))
    return epochs.select("tune", "trial_dir").distinct().select(
        "tune", "trial_dir", parts["dataset"].alias("dataset"), parts["model"].alias("model"),
        parts["optimizer"].alias("optimizer"), trial_number(F.col("trial_dir")).alias("trial_number"))


def best_trial(latest: DataFrame) -> DataFrame:
    """Per tune, the best trial by mask mAP50 of its best epoch, with F1 (0 on zero or NULL)."""
    scored = latest.where(F.col("map50_m").isNotNull())
    order = [-F.col("map50_m"), *_asc_nulls_last("trial_number"), F.col("trial_dir"), F.col("training_iteration")]
    cols = ["session", "trial_dir", "trial_number", "training_iteration", "precision_m", "recall_m",
            "map50_m", "map50_95_m"]
    best = argmin_rows(scored, ["tune"], order, cols)
    return best.select("tune", *cols, f1_score("precision_m", "recall_m", on_zero=0.0).alias("f1_m"))


def nest_by_prefix(df: DataFrame, separator: str = "/") -> DataFrame:
    """Columns named ``<group>/<field>`` become one struct column per group; other columns stay as they are.

    A group without any value in a row is null there.
    """
    groups: dict[str, list[tuple[Column, str]]] = {}
    for name in df.columns:
        group, found, field = name.partition(separator)
        if found:
            groups.setdefault(group, []).append((F.col(f"`{name}`"), field))
    nested = [F.when(reduce(or_, [c.isNotNull() for c, _ in fields]), F.struct(*[c.alias(f) for c, f in fields])).alias(group)
              for group, fields in groups.items()]
    return df.select(*[F.col(f"`{c}`") for c in df.columns if separator not in c], *nested)


def best_results_record(best: DataFrame, params: DataFrame) -> DataFrame:
    """Nest the best trial's parameters and metrics into one record per tune."""
    p = params.select(*TRIAL_KEYS, F.lit(True).alias("_ok"), *SEARCH_PARAMS, "optimizer", "batch")
    j = best.join(p, TRIAL_KEYS, "left")
    config = F.when(F.col("_ok"), F.struct(*[F.col(c) for c in SEARCH_PARAMS], F.col("optimizer"), F.col("batch")))
    metrics = F.struct(*[F.col(c) for c in ("precision_m", "recall_m", "map50_m", "map50_95_m", "f1_m")])
    return j.select("tune", trial_id(F.col("trial_dir")).alias("trial_id"), config.alias("config"),
                    metrics.alias("metrics"))


def narrow_ranges(leaderboard: DataFrame, clamps: Mapping[str, tuple[float, float]] = NARROW_CLAMPS,
                  keys: Sequence[str] = ("tune",)) -> DataFrame:
    """Per tune and parameter, a range spanning the two best trials' values, widened by
    ten percent of each end's magnitude and clamped on that end's side.

    With one ranked trial both values come from it; a missing value counts as
    0. Each end is clamped on one side only, so low can exceed high:
    ``is_valid`` says whether it does not.
    """
    keys = list(keys)
    params = list(clamps)
    per = leaderboard.groupBy(*keys).agg(
        *[F.max(F.when(F.col("rank") == 1, F.col(p))).alias(f"_{p}_1") for p in params],
        *[F.max(F.when(F.col("rank") == 2, F.col(p))).alias(f"_{p}_2") for p in params],
        F.max(F.col("rank") == 2).alias("_has2"),
    )
    cells = F.array(*[
        F.struct(F.lit(p).alias("param"), F.col(f"_{p}_1").alias("v1"),
                 F.when(F.col("_has2"), F.col(f"_{p}_2")).otherwise(F.col(f"_{p}_1")).alias("v2"),
                 F.lit(float(lo)).alias("_lo"), F.lit(float(hi)).alias("_hi")) for p, (lo, hi) in clamps.items()])
    long = per.select(*keys, F.inline(cells))
    v1 = F.coalesce(F.col("v1"), F.lit(0.0))
    v2 = F.coalesce(F.col("v2"), F.lit(0.0))
    lo, hi = F.least(v1, v2), F.greatest(v1, v2)
    low = F.greatest(lo - F.lit(0.1) * F.abs(lo), F.col("_lo"))
    high = F.least(hi + F.lit(0.1) * F.abs(hi), F.col("_hi"))
    out = long.select(*keys, "param", v1.alias("v1"), v2.alias("v2"), low.alias("low"), high.alias("high"))
    return out.withColumn("is_valid", F.col("low") <= F.col("high"))


def uniform_draw(seed: int, *parts: Column) -> Column:
    """A uniform value in [0, 1) from a hash of the seed and the parts.

    Pure function of its inputs, so retries, repartitioning and other engines
    give the same draw.
    """
    h = F.xxhash64(F.lit(seed), *parts)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def sample_trials(tune_manifests: DataFrame, seed: int = 0,
                  space: Mapping[str, tuple[float, float]] = SEARCH_SPACE) -> DataFrame:
    """Random-search parameter sets: per case, trials 0..iterations-1, each parameter
    drawn uniformly within its bounds (iterations from the case's first manifest row)."""
    first = argmin_rows(tune_manifests, ["case_key"], [F.col("manifest"), F.col("pos")], ["tuning_params"])
    trials = first.select("case_key", F.explode(F.when(
        F.col("tuning_params.iterations") > 0, F.sequence(F.lit(0), F.col("tuning_params.iterations") - 1))).alias("trial")).where(F.col("trial").isNotNull())
    draws = [
        (F.lit(float(lo)) + uniform_draw(seed, F.col("case_key"), F.col("trial"), F.lit(p)) * F.lit(float(hi - lo)))
        .alias(p) for p, (lo, hi) in space.items()]
    return trials.select("case_key", F.col("trial").cast("int").alias("trial"), *draws)


def trial_progress_curve(latest: DataFrame) -> DataFrame:
    """Mean learning curve per tune and epoch over the trials of its latest session."""
    return latest.groupBy("tune", "training_iteration").agg(
        F.count(F.lit(1)).alias("n_trials"), F.avg("map50_m").alias("mean_map50_m"),
        F.max("map50_m").alias("max_map50_m"), F.avg("box_loss").alias("mean_box_loss"))


def tune_summary(epochs: DataFrame) -> DataFrame:
    """Per tune: sessions, trials, epochs, compute time, best mAP50 and time span.

    Counted in three aggregation levels (trial, session, tune), each with a
    partial step, instead of distinct counts over the raw rows.
    """
    per_trial = epochs.groupBy("tune", "session", "trial_dir").agg(
        F.count(F.lit(1)).alias("n"), F.sum("time_this_iter_s").alias("secs"), F.max("map50_m").alias("best"),
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"))
    per_session = per_trial.groupBy("tune", "session").agg(
        F.count(F.lit(1)).alias("trials"), F.sum("n").alias("n"), F.sum("secs").alias("secs"),
        F.max("best").alias("best"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    return per_session.groupBy("tune").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum("trials").alias("n_trials"), F.sum("n").alias("n_epochs"),
        F.sum("secs").alias("train_seconds"), F.max("best").alias("best_map50_m"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        F.max("session").alias("latest_session"))


def select_by_pattern(df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] | None = None,
                      patterns: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Select columns by name pattern.

    With ``patterns``: every column containing a pattern, patterns in order
    and columns in table order within a pattern, each column once. Otherwise:
    columns starting with any ``include`` prefix (all when None) and with no
    ``exclude`` prefix. ``keep`` columns always come first.
    """
    names = [c for c in df.columns if c not in keep]
    if patterns is not None:
        chosen: list[str] = []
        for p in patterns:
            chosen += [c for c in names if p in c and c not in chosen]
    else:
        chosen = [c for c in names
                  if (include is None or any(c.startswith(p) for p in include))
                  and not any(c.startswith(p) for p in (exclude or ()))]
    return df.select(*keep, *chosen)


def iterative_range_search(epochs: DataFrame, params: DataFrame,
                           space: Mapping[str, tuple[float, float]] = SEARCH_SPACE,
                           clamps: Mapping[str, tuple[float, float]] = NARROW_CLAMPS, k: int = 2) -> DataFrame:
    """Replay a tune's sessions as successive search rounds.

    Round 0 searches the full space; every later round searches the range
    narrowed around the two best trials of the round before. Per (tune, round,
    parameter) the output has the range searched, how many of the round's
    trials fall inside it, and the range handed to the next round.
    """
    # one row per tune session, read by three later steps: computed once from the logs
    rounds = materialize(epochs.select("tune", "session").distinct().withColumn(
        "round", F.row_number().over(Window.partitionBy("tune").orderBy("session")) - 1))
    sessions = rounds.select("tune", "session")
    best = best_epoch(epochs)
    board = attach_params(top_trials(best, k), params)
    nxt = narrow_ranges(board, clamps, keys=("tune", "session")).join(rounds, ["tune", "session"])
    nxt = nxt.select("tune", (F.col("round") + 1).alias("round"), "param", F.col("low").alias("_nlow"),
                     F.col("high").alias("_nhigh"), F.col("is_valid").alias("_nvalid"))
    here = nxt.select("tune", "round", "param", F.col("_nlow").alias("next_low"),
                      F.col("_nhigh").alias("next_high"), F.col("_nvalid").alias("next_valid"))
    here = here.withColumn("round", F.col("round") - 1)
    trial_vals = params.join(sessions, ["tune", "session"], "left_semi").join(rounds, ["tune", "session"])
    cells = F.array(*[F.struct(F.lit(p).alias("param"), F.col(p).alias("value"),
                               F.lit(float(lo)).alias("_lo0"), F.lit(float(hi)).alias("_hi0"))
                      for p, (lo, hi) in space.items()])
    vals = trial_vals.select("tune", "session", "round", F.inline(cells))
    vals = vals.join(nxt, ["tune", "round", "param"], "left")
    low = F.when(F.col("round") == 0, F.col("_lo0")).otherwise(F.col("_nlow"))
    high = F.when(F.col("round") == 0, F.col("_hi0")).otherwise(F.col("_nhigh"))
    vals = vals.select("tune", "session", "round", "param", low.alias("low"), high.alias("high"), "value")
    per_round = vals.groupBy("tune", "session", "round", "param").agg(
        F.first("low").alias("low"), F.first("high").alias("high"), F.count(F.lit(1)).alias("n_trials"),
        F.sum(F.when(F.col("value").between(F.col("low"), F.col("high")), 1).otherwise(0)).alias("n_within"))
    return per_round.join(here, ["tune", "round", "param"], "left").select(
        "tune", "round", "session", "param", "low", "high", "n_trials", "n_within", "next_low", "next_high",
        "next_valid")


def parameter_effects(best: DataFrame, params: DataFrame, names: Sequence[str] = SEARCH_PARAMS) -> DataFrame:
    """Spearman's rank correlation of each search parameter with the trials' best F1, per tune.

    ``best`` has a row per trial. Trials without the parameter don't count for
    it. The effect is null with fewer than three trials, or if all have the same
    value or the same score. Ranks come from running counts of the distinct
    values, so a tune with very many trials isn't sorted in one task.
    """
    cells = F.array(*[F.struct(F.lit(p).alias("param"), F.col(p).alias("value")) for p in names])
    trials = best.select(*TRIAL_KEYS, "f1_m").join(params.select(*TRIAL_KEYS, *names), TRIAL_KEYS)
    pairs = trials.select("tune", "f1_m", F.inline(cells)).withColumn("value", nan_to_null("value"))
    sides = F.array(F.struct(F.lit("value").alias("side"), F.col("value").alias("x")),
                    F.struct(F.lit("score").alias("side"), F.col("f1_m").alias("x")))
    keys = ["tune", "param", "side"]
    counts = pairs.where("value IS NOT NULL").select("tune", "param", F.inline(sides)).groupBy(*keys, "x").agg(
        F.count(F.lit(1)).alias("n"))
    ranks = running_sums(counts, keys, ["x"], ["n"]).select(
        *keys, "x", (F.col("n_cum") - (F.col("n") - 1) / 2).alias("rank"))
    of_value = ranks.where("side = 'value'").select("tune", "param", F.col("x").alias("value"), F.col("rank").alias("_v"))
    of_score = ranks.where("side = 'score'").select("tune", "param", F.col("x").alias("f1_m"), F.col("rank").alias("_s"))
    ranked = pairs.join(of_value, ["tune", "param", "value"], "left").join(of_score, ["tune", "param", "f1_m"], "left")
    score = F.when(F.col("_v").isNotNull(), F.col("_s"))
    n = F.count("value")
    effect = F.try_divide(F.covar_pop("_v", score), F.stddev_pop("_v") * F.stddev_pop(score))
    return ranked.groupBy("tune", "param").agg(
        n.alias("n_trials"), F.when(n >= 3, F.round(effect, 6)).alias("effect"))
