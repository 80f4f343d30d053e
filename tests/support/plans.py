"""Helpers for inspecting executed query plans."""


def executed_nodes(df):
    """Execute a query and return the nodes of its final physical plan, root first."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        nodes.append(node)
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack.extend(
                node.children().apply(i) for i in range(node.children().size())
            )
    return nodes


def get_output_row_counts(node_name, df):
    """Execute a query and return the output row count of each plan node with the given name."""
    nodes = [node for node in executed_nodes(df) if node.nodeName() == node_name]
    return [node.metrics().apply("numOutputRows").value() for node in nodes]
