"""Tests that compare fund attribution and score propagation with sequential reference implementations."""

from collections import Counter, defaultdict, deque

import pyarrow.parquet as pq
import pytest

from ledgertide.operators.influence import compute_pagerank
from ledgertide.queries import networks, trails
from ledgertide.settings import RISKY_CATEGORIES
from ledgertide.sources.dataset import Dataset
from tests.builders import Transfer, normalize_transfers
from tests.comparing import assert_rows_equal


class ReferenceChain:
    def __init__(self, data_dir: str):
        self.folder = data_dir
        raw_rows = pq.read_table(f"{data_dir}/token_transfers.parquet").to_pylist()
        transfers = normalize_transfers([Transfer(**row) for row in raw_rows])
        self.wallets = {
            address
            for row in transfers
            for address in (row.from_address, row.to_address)
        }
        self.payments = [
            t for t in transfers if t.amount and t.from_address != t.to_address
        ]
        entities = pq.read_table(f"{data_dir}/known_entities.parquet").to_pylist()
        self.categories = {entity["address"]: entity["category"] for entity in entities}

    def volume_by(self, address_field: str) -> Counter:
        volumes = Counter()
        for payment in self.payments:
            volumes[getattr(payment, address_field)] += payment.amount
        return volumes


@pytest.fixture(params=["tangled_dir", "sample_dir"])
def chain(request) -> ReferenceChain:
    return ReferenceChain(request.getfixturevalue(request.param))


def test_fifo_fund_matching_matches_per_wallet_queue(spark, chain):
    unspent_lots, expected = defaultdict(deque), []
    for block, index, _, _, payer, payee, amount in chain.payments:
        unmatched_amount = amount
        queue = unspent_lots[payer]
        while unmatched_amount and queue:
            lot_key, lot_balance = queue.popleft()
            matched_amount = min(unmatched_amount, lot_balance)
            expected.append((payer, block, index, *lot_key, matched_amount))
            unmatched_amount -= matched_amount
            if lot_balance > matched_amount:
                queue.appendleft((lot_key, lot_balance - matched_amount))
        if unmatched_amount:
            expected.append((payer, block, index, None, None, unmatched_amount))
        unspent_lots[payee].append(((block, index), amount))
    assert_rows_equal(
        trails.fifo_fund_matching(spark, chain.folder).collect(), expected
    )


def test_stolen_funds_tracing_matches_sequential_replay(spark, chain):
    net_flow, balance = Counter(), Counter()
    for *_, payer, payee, amount in chain.payments:
        net_flow[payer] -= amount
        net_flow[payee] += amount
        balance[payer] = max(balance[payer], -net_flow[payer])

    tainted_balance = defaultdict(Counter)
    tainted_inflow = Counter()
    for *_, payer, payee, amount in chain.payments:
        fraction = float(amount / balance[payer])
        outflow_by_hop = {
            hop: stolen * fraction for hop, stolen in tainted_balance[payer].items()
        }
        tainted_balance[payer].subtract(outflow_by_hop)
        if payer in chain.categories:
            outflow_by_hop = (
                {0: float(amount)} if chain.categories[payer] == "theft" else {}
            )
        balance[payer] -= amount
        balance[payee] += amount
        for hop, stolen in outflow_by_hop.items():
            if hop < 4:
                tainted_balance[payee][hop + 1] += stolen
                tainted_inflow[payee, hop + 1] += stolen

    expected = [
        (*key, stolen) for key, stolen in tainted_inflow.items() if stolen > 0.005
    ]
    assert {hop for _, hop, _ in expected} == {1, 2, 3, 4}
    assert_rows_equal(
        trails.stolen_funds_tracing(spark, chain.folder).collect(), expected
    )


def test_pagerank_matches_power_iteration(spark, chain):
    wallet_count = len(chain.wallets)
    sent_volume = chain.volume_by("from_address")
    ranks = dict.fromkeys(chain.wallets, 1 / wallet_count)
    for _ in range(15):
        dangling_mass = sum(
            rank for wallet, rank in ranks.items() if not sent_volume[wallet]
        )
        next_ranks = dict.fromkeys(
            chain.wallets, (0.15 + 0.85 * dangling_mass) / wallet_count
        )
        for *_, payer, payee, amount in chain.payments:
            next_ranks[payee] += (
                0.85 * ranks[payer] * float(amount / sent_volume[payer])
            )
        ranks = next_ranks
    assert sum(ranks.values()) == pytest.approx(1)
    result_df = compute_pagerank(
        Dataset(spark, chain.folder).transfers, routes_per_slice=10
    )
    assert_rows_equal(result_df.collect(), ranks.items())


def test_risk_exposure_matches_iterative_weighted_average(spark, chain):
    received_volume = chain.volume_by("to_address")
    seed_scores = {
        wallet: 1.0
        for wallet, category in chain.categories.items()
        if category in RISKY_CATEGORIES
    }
    scores_by_step = [defaultdict(float, seed_scores)]
    for _ in range(8):
        scores_by_step.append(defaultdict(float, seed_scores))
        for *_, payer, payee, amount in chain.payments:
            if payee not in chain.categories:
                scores_by_step[-1][payee] += scores_by_step[-2][payer] * float(
                    amount / received_volume[payee]
                )
    expected = [
        (wallet, scores_by_step[1][wallet], scores_by_step[8][wallet])
        for wallet in chain.wallets
    ]
    assert_rows_equal(networks.risk_exposure(spark, chain.folder).collect(), expected)
