"""Job entry points. Each job takes a Spark session, a data directory and its own parameters.

Jobs that persist data take `output_dir`, a `Warehouse` directory. If it is omitted, their tables are kept in the
shared checkpoint directory until the Spark application ends. Every job returns its result as a DataFrame.
"""
