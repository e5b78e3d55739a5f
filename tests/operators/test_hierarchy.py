from caremart.operators.frames import literal_table
from caremart.operators.hierarchy import build_closure_table
from tests.support import to_multiset


def test_closure_table_handles_deep_chains_cycles_and_missing_parents(spark):
    parents = {node: node - 1 or None for node in range(1, 131)}
    parents |= {200: 201, 201: 202, 202: 200, 203: 200, 300: 300, 400: 999}
    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [
            (node, ancestor, distance) for distance, ancestor in enumerate(path)
        ]
    nodes_df = literal_table(spark, parents.items(), "node int, parent int")
    assert to_multiset(build_closure_table(nodes_df, "node", "parent")) == to_multiset(
        expected
    )
