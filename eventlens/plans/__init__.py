"""The jobs: each reads the event tables below a base folder and returns a DataFrame.

Every job function has the signature ``job(spark, base_dir) -> DataFrame``.
"""
