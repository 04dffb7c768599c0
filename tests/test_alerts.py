"""Tests that alerts use the latest scorable row for each station."""

from motecast.domain import FEATURES, STATION, TIME
from motecast.jobs import modelling
from motecast.ml.classifiers import Forecaster
from motecast.ml.ensembles import Ensemble, Node
from motecast.ml.preparation import build_scorable_rows
from tests.builders import (
    create_input_df,
    make_edge_case_history,
    collect_sorted_tuples,
)
from tests.plans import executed


def test_filters_to_latest_timestamp_before_sorting(spark, store):
    records = list(make_edge_case_history())
    history = create_input_df(
        spark,
        "station_hours",
        records + [row | {"row_id": -1 - row["row_id"]} for row in records],
    )
    tree = Node(2, 0, FEATURES[0], 25.0, (Node(1, 0.0), Node(1, 1.0)))
    modelling.save_forest(Forecaster(Ensemble((tree,))), store)
    with executed(spark) as execution:
        modelling.publish_alerts(history, store)
    sort_nodes = [
        node for node in execution.nodes() if node["nodeName"] == "SortAggregate"
    ]
    assert sort_nodes and all(
        "LeftSemi" in str(node["children"]) for node in sort_nodes
    )
    latest_row_ids = {
        station: row_id
        for station, _, row_id in collect_sorted_tuples(
            build_scorable_rows(history), STATION, TIME, "row_id"
        )
    }
    assert (
        dict(collect_sorted_tuples(store.read("alerts"), STATION, "row_id"))
        == latest_row_ids
    )
