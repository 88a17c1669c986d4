"""shoal: Spark DataFrame jobs for image-segmentation experiment data.

The package turns the tables of a segmentation experiment workflow (COCO
datasets, run and tuning manifests, trial logs, status events, predictions,
timings and validation results) into curated datasets, work lists,
leaderboards, evaluation rows and comparison reports.

Layout:
    functions/  column expressions (F1, key parsing, NaN handling, paths)
    sources/    readers and writers (tables, results CSV, manifests, COCO files)
    operators/  DataFrame -> DataFrame operators, grouped by area
    plans/      whole jobs of (spark, root) that read tables and run operators
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
