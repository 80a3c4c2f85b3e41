"""The plans chosen for large, crowded tables give the same results as those for small ones."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ledgertide.operators import similarity
from ledgertide.plans import joins, scans
from ledgertide.queries import (
    compliance,
    dashboard,
    maintenance,
    networks,
    trails,
    wallets,
)
from ledgertide.queries.definitions import load_sql_definition
from ledgertide.sources import tables
from tests.builders import values
from tests.comparing import assert_matches_sql


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with (
        patch.multiple(joins, BROADCAST_LIMIT_BYTES=-1, TILE_ROWS=2),
        patch.multiple(similarity, _LARGE_SET=0, _SMALL_SET=6),
        patch.object(tables, "_MAX_BROADCAST_BLOCKS", 0),
        patch.multiple(scans, _MIN_CROWDED_ROWS=0, _LOGS_PER_CHUNK=4),
    ):
        yield


def test_a_burst_in_one_block_is_cut_up_and_quiet_spans_are_not(spark):
    quiet = spark.range(0, 50_000, 100).select("id", F.lit(0))
    burst = spark.range(1, 1000).select(F.lit(5_000), F.col("id").cast("int"))
    places = quiet.union(burst).toDF("block_number", "log_index")
    chunks = values(
        places.orderBy(*places.columns).select(scans.build_chunk_column(places))
    )
    assert chunks == sorted(chunks)
    assert max(map(chunks.count, chunks)) == chunks.count(chunks[0]) == 11


@pytest.mark.parametrize(
    "query",
    [
        compliance.dormant_wallet_wakeups,
        compliance.layering_paths,
        compliance.returned_funds,
        compliance.unusual_transfers,
        dashboard.daily_ecosystem_kpis,
        maintenance.repair_lost_transfers,
        networks.similar_wallets,
        trails.batch_two_hop_trails,
        trails.exchange_daily_net_flow,
        trails.fifo_fund_matching,
        trails.trail_all_paths,
        trails.trail_destinations,
        trails.whale_next_hop,
        wallets.batch_wallet_histories,
        wallets.wallet_amount_distribution,
        wallets.whale_labels_as_of,
    ],
)
def test_query_matches_its_definition(spark, tangled_dir, query):
    assert_matches_sql(
        query(spark, tangled_dir), tangled_dir, load_sql_definition(query.__name__)
    )
