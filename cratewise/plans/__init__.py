"""Named, ready-to-run queries. Each takes a session and a folder of tables, and returns a DataFrame.

The folder is a published warehouse or holds plain `<table>.parquet` files. It is only read: a plan that
runs a job does so in a scratch warehouse and returns what the job published there.
"""
