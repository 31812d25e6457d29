"""Ready-made jobs. Each module holds pure ``DataFrame`` functions, entry points that take a
session and the folder of input tables, and DuckDB SQL stating what each query returns."""
