"""Jobs: named end-to-end plans over a folder of tables, each ``f(spark, data_dir)``."""
