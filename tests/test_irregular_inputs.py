"""Inputs that once lost rows or values: part files, texts with white space, names that share a label file."""

from pyspark.sql import functions as F

from shoal.operators import trials
from shoal.plans import experiments, streams
from shoal.sources.tables import read_table


def test_stream_reads_a_folder_of_part_files(spark, small_root, tmp_path):
    epochs = read_table(spark, small_root, "trial_epochs")
    epochs.repartition(3).write.parquet(f"{tmp_path}/trial_epochs.parquet")
    whole, parts = (streams.stream_best_epoch(spark, root) for root in (small_root, str(tmp_path)))
    assert whole.count() > 0 and whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_no_iterations_give_no_trials(spark, small_root):
    cases = read_table(spark, small_root, "tune_manifests")
    none = cases.withColumn("tuning_params", F.col("tuning_params").withField("iterations", F.lit(0)))
    assert trials.sample_trials(none).count() == 0 and trials.sample_trials(cases).count() > 0


def test_tuning_plan_returns_only_its_rows(spark, small_root):
    plan = experiments.plan_tuning_cases(spark, small_root)
    rows = plan.collect()
    assert {r.manifest for r in rows} == {"tuning_grid.json"} and {r.task for r in rows} == {"segment"}
    assert sorted(r.pos for r in rows) == list(range(len(rows))) and not any(r.done for r in rows)
    assert all(r.data == f"datasets_yaml/{r.dataset}.yaml" for r in rows)
