"""The jobs: trip cleaning and summaries, indicator analyses, salary summaries,
warehouse loads and word counts, each at DataFrame level and as functions of
``(spark, folder)`` over a folder of Parquet tables."""
