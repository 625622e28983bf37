"""Jobs: each reads the landed tables under a data folder, runs operators and returns a DataFrame.

Every job is a function ``job(spark, data_dir)``.  Jobs that persist results
write them to a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return the written table.
"""
