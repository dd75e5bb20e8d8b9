import json
import random

import pytest
from searchlens.queries.seeds import taxonomy_outline
from searchlens.sources.landing import read_landed
from tests.support import make_landing_df, node, tree, collect_sorted_rows

TAXONOMY = [
    node(3, "Arts (a.k.a. Fun)"),
    node(18, "Shopping", node(68, "Apparel", node(964, "Boots"), node(223, "Hats"))),
]


def make_category_trees_df(spark, *bodies):
    return make_landing_df(
        spark,
        "category_trees",
        [tree(run_id, body) for run_id, body in enumerate(bodies)],
    )


def flatten_tree_in_python(run_id, top_level_nodes):
    rows_by_id = {}
    stack = [({"id": "root", "children": top_level_nodes}, -1)]
    while stack:
        current, depth = stack.pop()
        if current.get("id") is not None and current["id"] not in rows_by_id:
            rows_by_id[current["id"]] = (
                run_id,
                len(rows_by_id),
                current["id"],
                current.get("name") or "",
                depth,
            )
            children = sorted(
                current.get("children") or [], key=lambda child: child.get("name") or ""
            )
            stack += [(child, depth + 1) for child in reversed(children)]
    return list(rows_by_id.values())[1:]


def test_taxonomy_outline_matches_python_depth_first_traversal(spark, odd_tables):
    expected = []
    for run_id, body in collect_sorted_rows(
        read_landed(spark, odd_tables, "category_trees"), "run_id", "body"
    ):
        try:
            expected += flatten_tree_in_python(
                run_id, json.loads(body or "{}").get("children")
            )
        except json.JSONDecodeError:
            continue
    assert collect_sorted_rows(taxonomy_outline(spark, odd_tables)) == expected
