"""Tests that pipeline output is unchanged when Spark recomputes lost stages."""

import corpus_pipeline
from tests.faults import losing_shuffle_output


def test_shuffle_output_loss_does_not_change_filtering_or_packing(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    baseline = sorted(corpus_pipeline.run(spark, data_dir).collect())
    with losing_shuffle_output(spark):
        recovered = sorted(corpus_pipeline.run(spark, data_dir).collect())
    assert recovered == baseline != []
