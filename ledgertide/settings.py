"""Chain constants and default settings shared by all jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Token:
    """An ERC-20 token whose transfers are stored and valued at one dollar per unit."""

    contract: str
    symbol: str = "USDT"
    decimals: int = 6

    def __post_init__(self) -> None:
        if not 0 <= self.decimals <= 6:
            raise ValueError(
                "the transfers table keeps amounts to at most six decimal places"
            )


# The USDT contract on Ethereum mainnet, and the ERC-20 Transfer event signature hash (topic 0).
MAINNET_USDT = Token("0xdac17f958d2ee523a2206206994597c13d831ec7")
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

# Well-known mainnet addresses that seed a new registry, as (address, label, category).
MAINNET_ENTITIES = (
    ("0xdac17f958d2ee523a2206206994597c13d831ec7", "Tether: USDT Contract", "token"),
    ("0x7a250d5630b4cf539739df2c5dacb4c659f2488d", "Uniswap V2: Router", "dex"),
    ("0xe592427a0aece92de3edee1f18e0157c05861564", "Uniswap V3: Router", "dex"),
    (
        "0x28c6c06298d514db089934071355e5743bf21d60",
        "Binance: Hot Wallet 14",
        "exchange",
    ),
    ("0x21a31ee1afc51d94c2efccaa2092ad1028285549", "Binance: Hot Wallet 1", "exchange"),
    (
        "0xdfd5293d8e347dfee59e53615b0057b1a12965b3",
        "Binance: Deposit Wallet",
        "exchange",
    ),
    ("0xa9d1e08c7793af67e9d92fe308d5697fb81d3e43", "Coinbase: Prime", "exchange"),
    (
        "0xac54d27dd345e13f5a923659c43eaf3464471630",
        "Whale / Market Maker Alpha",
        "market_maker",
    ),
)

# Minimum amount in USD for a transfer to count as a whale transfer and trigger an alert.
WHALE_THRESHOLD = 50_000

# Registry categories whose funds taint any address exposed to them.
RISKY_CATEGORIES = ("mixer", "sanctioned", "theft")

# Display text: the placeholder label for a missing address, and the transaction URL prefix.
MISSING_ADDRESS_LABEL = "No Outbound Transfer Logged"
EXPLORER_TX_URL = "https://etherscan.io/tx/"

# Polling interval for new files in streams (one block time), and the timeout for node requests.
POLL_SECONDS = 12
REQUEST_TIMEOUT_SECONDS = 10
