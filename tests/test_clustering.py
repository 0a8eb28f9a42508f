"""Bigram counts against Python, and the clustering laws."""

import os
import time

import numpy as np
import pyarrow.parquet as pq


def test_cluster_examples_are_cluster_nine_among_first_posts(spark, data_root):
    from decimal import Decimal

    from spamsift.plans import batch

    data_dir = os.path.join(data_root, "sf0.001")
    assigned = {(r.id_str, r.text): r.cluster for r in batch.cluster_posts(spark, data_dir).collect()}
    first = sorted(assigned, key=lambda k: (Decimal(k[0]), k[0], k[1]))[:1000]
    want = {k for k in first if assigned[k] == 9}
    got = {(r.id_str, r.text) for r in batch.cluster_examples(spark, data_dir).collect()}
    assert got == want
