"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the workload's tables from
``<data_dir>/<table>.parquet`` and returns a DataFrame; jobs that write (slices, baseline,
snapshot, stream tables) do so in a fresh folder under the session's checkpoint folder."""
