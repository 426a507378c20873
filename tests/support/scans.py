"""Measure how many rows a DataFrame reads from its Parquet files."""


def count_decoded_rows(df):
    """Execute a DataFrame and return the number of rows in the Parquet pages it read.

    The plan must contain only scans, filters and unions.
    """
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
