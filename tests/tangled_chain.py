"""Generate a small synthetic blockchain dataset that is dense with edge cases.

The pools of wallets and amounts are small, so ties, cycles, self-transfers and exact threshold
values are common. Block numbers cross span, bucket and day boundaries. The data includes
duplicate rows, mixed-case values and malformed records.
"""

import itertools
import random
from collections import defaultdict
from decimal import Decimal

from ledgertide.functions.chain import BLOCKS_PER_SPAN
from ledgertide.queries.defaults import EXCHANGE_WALLET, SUSPECT, TOKEN, TRADING_DESK
from ledgertide.settings import TRANSFER_TOPIC
from tests import builders
from tests.builders import address, hex_word

DESK = TRADING_DESK.lower()
ENTITIES = [
    (DESK, "Heron Trading: Desk", "market_maker"),
    (SUSPECT, "Vault Raider", "theft"),
    (EXCHANGE_WALLET, "Plover: Payout", "exchange"),
    (address(0xE2), "Plover: Cold: Second", "exchange"),
    (address(0xE3), "Måke", "exchange"),
    (address(0xE4), "Mist: Pool", "mixer"),
    (address(0xE5), ": nameless", None),
]
TOKENS = [
    (TOKEN.contract, "USDT", 6),
    (address(0xC1), "USDT", 18),
    (address(0xC2), None, 0),
    (address(0xC3), "WIDE", 19),
    (address(0xC4), "VAGUE", None),
]
WALLETS = [address(0xAB00 + number) for number in range(22)] + [
    entry[0] for entry in ENTITIES
]
AMOUNTS = [
    *(
        "0",
        "0.000001",
        "0.5",
        "1",
        "2.675",
        "10",
        "10",
        "100",
        "1000",
        "9999.999999",
        "10000",
    ),
    *("20000", "45000", "49999.999999", "50000", "55555.555555", "1000000"),
]

_BOUNDARY_BLOCKS = (
    18_555 * BLOCKS_PER_SPAN,
    19_200_000,
    19_504_800,
    19_532 * BLOCKS_PER_SPAN,
)
BLOCKS = [
    boundary + offset
    for boundary in _BOUNDARY_BLOCKS
    for offset in range(-30, 30)
    if offset % 7 != 3
]


def _randomize_case(rng: random.Random, text: str | None) -> str | None:
    return text and rng.choice([text, text, "0x" + text[2:].upper()])


def _randomize_address_case(rng: random.Random, rows: list) -> list:
    rows = [
        row._replace(
            tx_hash=_randomize_case(rng, row.tx_hash)[rng.choice([0, 0, 2]) :],
            from_address=_randomize_case(rng, row.from_address),
            to_address=_randomize_case(rng, row.to_address),
        )
        for row in rows
    ]
    rows += rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_planted_patterns(rng: random.Random):
    """Yield (block, sender, recipient, amount) for transfer patterns unlikely to occur at random."""
    new_addresses = map(address, itertools.count(0xF000))
    start_block = _BOUNDARY_BLOCKS[0] - 3
    for num_hops in (2, 3, 9):
        amount = Decimal(80_000)
        holder = next(new_addresses)
        yield start_block, SUSPECT, holder, amount
        for hop in range(num_hops):
            amount = round(amount * Decimal(rng.choice(["0.9", "0.95", "1"])), 6)
            yield start_block + hop + 1, holder, rng.choice(WALLETS), 7
            yield start_block + hop + 1, holder, (holder := next(new_addresses)), amount
    for intermediary in itertools.islice(new_addresses, 5):
        yield start_block, WALLETS[0], intermediary, 20_000
        yield start_block + rng.choice([1, 2, 25]), intermediary, WALLETS[1], 19_000
    customers = list(itertools.islice(new_addresses, 12))
    for deposit_address in itertools.islice(new_addresses, 8):
        yield start_block, deposit_address, rng.choice(
            [EXCHANGE_WALLET, address(0xE3)]
        ), 500
        for customer in rng.sample(customers, rng.randrange(3)):
            yield start_block, customer, deposit_address, 250
    lookalike_addresses = [address(variant << 80 | 0xBEEF) for variant in range(1, 4)]
    for _ in range(25):
        pair = rng.sample(
            [
                rng.choice([WALLETS[2], lookalike_addresses[0]]),
                rng.choice(lookalike_addresses),
            ],
            2,
        )
        yield rng.choice(BLOCKS), *pair, rng.choice(["0", "0.5", "1", "900"])
    payees = list(itertools.islice(new_addresses, 7))
    for bot in itertools.islice(new_addresses, 8):
        for payee in rng.sample(payees, rng.choice([4, 5, 6, 7, 7])):
            yield rng.choice(BLOCKS), bot, payee, 3


def _generate_transfers(rng: random.Random) -> list:
    weighted_wallets = WALLETS + [WALLETS[0]] * 12
    random_transfers = [
        (
            rng.choice(BLOCKS[2:]),
            rng.choice(weighted_wallets),
            rng.choice(weighted_wallets),
            rng.choice(AMOUNTS),
        )
        for _ in range(700)
    ]
    index_counters = defaultdict(itertools.count)
    rows = []
    for block, sender, recipient, amount in [
        *_generate_planted_patterns(rng),
        *random_transfers,
    ]:
        tx_hash = hex_word(block * 1000 + rng.randrange(3))
        log_index = 2 * next(index_counters[block])
        rows.append(
            builders.make_transfer(block, log_index, sender, recipient, amount, tx_hash)
        )
    return _randomize_address_case(rng, rows)


def _transactions(rng: random.Random) -> list:
    rows = [
        builders.make_transaction(
            block,
            index,
            rng.choice(WALLETS[10:]),
            rng.choice([*WALLETS, None, *[TOKEN.contract] * 9]),
            rng.choice(
                ["0", "0", "0.000000000000000001", "20", "123456789.123456789123456789"]
            ),
            rng.choice(
                ["0", "2.000000001", "2.000000001", "3", "10.000000005", "10.000000006"]
            ),
        )._replace(tx_hash=hex_word(block * 1000 + index % 6))
        for block in BLOCKS
        for index in range(rng.choice([0, 1, 4, 5, 8]))
    ]
    return _randomize_address_case(rng, rows)


def _generate_raw_transaction(rng: random.Random) -> dict:
    edge_cases = [
        *({"hash": text} for text in (None, "0x12", hex_word(0xAB)[2:].upper())),
        *({"from": text} for text in (None, address(1) + "0", "0X" + "AB" * 20)),
        *({"to": text} for text in (None, "0x", "")),
        *(
            {"value": text}
            for text in ("0x", "0x1zz", hex(2**124), "0x" + "0" * 65, hex_word(2**64))
        ),
        {"gasPrice": None, "value": "12"},
    ]
    valid_fields = {
        "value": hex(rng.getrandbits(80)),
        "gasPrice": hex(rng.getrandbits(36)),
    }
    valid_fields["from"] = rng.choice(WALLETS)
    overrides = rng.choice(edge_cases) if rng.random() < 0.4 else {}
    return builders.make_raw_transaction(**valid_fields | overrides)


def _generate_raw_log(rng: random.Random, index: int) -> dict:
    address_topics = [hex_word(2**255 + rng.randrange(9)), hex_word(0xABC).upper()]
    edge_cases = [
        *(
            {"address": _randomize_case(rng, token[0])}
            for token in [*TOKENS, (address(0xC9),)]
        ),
        *(
            {"topics": [TRANSFER_TOPIC, *address_topics, hex_word(5)][:count]}
            for count in (0, 2, 4)
        ),
        {"topics": [hex_word(7), *address_topics]},
        {"topics": [TRANSFER_TOPIC.upper(), *address_topics]},
        {"topics": [TRANSFER_TOPIC, address(1), hex_word(2)], "data": None},
        *(
            {"data": text}
            for text in (
                None,
                "0x",
                "0xg",
                "0x0",
                hex_word(2**124),
                hex_word(2**256 - 1),
            )
        ),
        {"data": hex_word(1) + "00", "transactionHash": None},
        {"data": hex(2**124 - 1), "address": rng.choice(TOKENS[1:])[0]},
        *({"transactionHash": text} for text in (None, "0x1", hex_word(0xAB)[2:])),
    ]
    overrides = rng.choice(edge_cases) if rng.random() < 0.6 else {}
    return builders.make_raw_log(index, rng.choice([0, 5, 49_999, 50_000]), **overrides)


def _generate_payload(rng: random.Random, block: int) -> str | None:
    fork = rng.randrange(3)
    transactions = [_generate_raw_transaction(rng) for _ in range(rng.randrange(4))]
    logs = [_generate_raw_log(rng, 3 * index) for index in range(rng.randrange(5))]
    parent_fork = (block * 7 + fork * (1 + block % 2)) % 4
    logs = rng.choice([logs] * 5 + [None])
    payload = builders.make_block_payload(block, transactions, logs, fork, parent_fork)
    # Intentionally malformed RPC responses.
    malformed = [
        None,
        "",
        "null",
        payload[:-1],
        payload[:90],
        payload + "x",
        payload * 2,
        f"[{payload}]",
    ]
    malformed += [
        '{"number":null}',
        '{"error":{"code":-32005}}',
        "<html>",
        payload.replace('"', "'"),
    ]
    return rng.choice(malformed) if rng.random() < 0.2 else payload


def _generate_block_feed(rng: random.Random) -> list:
    block_numbers = [
        *range(21_999_990, 22_000_040),
        22_400_000,
        22_400_001,
        *BLOCKS[:6],
    ]
    return [
        builders.make_delivery(
            delivery_id,
            block,
            _generate_payload(rng, block),
            rng.choice([-1, 2.25, 3600, 3600.5]),
        )
        for delivery_id, block in enumerate(rng.choices(block_numbers, k=260))
    ]


def _generate_event_logs(rng: random.Random) -> list:
    fields = ("transactionHash", "address", "topics", "data")
    rows = [
        (hex(block), hex(index), *map(_generate_raw_log(rng, index).get, fields))
        for block in [18_500_000, *BLOCKS[::5]]
        for index in range(6)
    ]
    return rows + rng.choices(rows, k=40)


def _generate_address_input(rng: random.Random) -> str | None:
    wallet = _randomize_case(rng, rng.choice(WALLETS))
    variants = [
        f" {wallet}\t\n",
        f"\u00a0{wallet}\u2003",
        f"{wallet}\u200b",
        wallet.upper(),
    ]
    return rng.choice(
        [wallet, wallet, *variants, wallet[:-1], None, "", "  ", "Plover"]
    )


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    entity_updates = [
        (
            row_id,
            _generate_address_input(rng),
            rng.choice(BLOCKS[::20]),
            rng.random() < 0.3,
        )
        + (
            rng.choice([None, f"Name {row_id}", f"Name {row_id}"]),
            rng.choice([None, "dex"]),
        )
        for row_id in range(150)
    ]
    return {
        "token_transfers": _generate_transfers(rng),
        "eth_transactions": _transactions(rng),
        "block_headers": [
            (block, hex_word(block), hex_word(block - 1 if block % 11 else 0))
            + (builders.utc_datetime(builders.block_epoch_seconds(block)),)
            for block in [*rng.sample(BLOCKS, len(BLOCKS) - 12), BLOCKS[-1] + 9]
        ],
        "block_feed": _generate_block_feed(rng),
        "event_logs": _generate_event_logs(rng),
        "known_entities": ENTITIES,
        "token_contracts": TOKENS,
        "entity_updates": entity_updates + entity_updates[:10],
        "address_lookups": [
            (row_id, _generate_address_input(rng), builders.utc_datetime(0))
            for row_id in range(60)
        ],
        "wallet_reviews": [
            (
                row_id,
                _randomize_case(rng, rng.choice(WALLETS)),
                rng.choice([True, False, None]),
            )
            + (builders.utc_datetime(rng.randrange(3)),)
            for row_id in range(70)
        ],
    }
