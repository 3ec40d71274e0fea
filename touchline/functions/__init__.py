"""Column expressions built from native Spark functions; none of them runs Python on the executors."""
