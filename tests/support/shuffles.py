"""Measure how many rows a DataFrame shuffles."""


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    n_rows = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            n_rows += node.metrics().apply("shuffleRecordsWritten").value()
    return n_rows
