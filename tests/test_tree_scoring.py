"""Tests for scoring with a single small decision tree."""

from motecast.domain import FEATURES
from motecast.ml.ensembles import Ensemble, Node
from motecast.scratch import create_local_table
from tests.builders import collect_sorted_tuples


def test_small_tree_avoids_python_udf_and_matches_equivalent_forest(spark, capsys):
    subtree = Node(2, 0, FEATURES[1], 1.0, (Node(1, 0.25), Node(1, 0.5)))
    tree = Node(3, 0, FEATURES[0], 1.0, (subtree, Node(1, 0.75)))
    values = [0.0, 1.0, 2.0, None, float("nan")]
    rows = [(f"{a} {b}", a, b, *[0.0] * 13) for a in values for b in values]
    df = create_local_table(
        spark, rows, "id string, " + ", ".join(f"{name} double" for name in FEATURES)
    )
    tree_scores_df, forest_scores_df = (
        df.select("id", Ensemble((tree,) * num_trees).score().alias("score"))
        for num_trees in (1, 2)
    )
    tree_scores_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert collect_sorted_tuples(tree_scores_df) == collect_sorted_tuples(
        forest_scores_df
    )
