"""Default query parameters."""

from pyspark.sql import SparkSession

from ledgertide.plans.staging import scratch_folder
from ledgertide.settings import Token

# The monitored chain's USDT contract. For Ethereum mainnet, pass `settings.MAINNET_USDT`.
TOKEN = Token("0x7e32b55fb75023c356f7e70d789f72320f16443f")

# Watchlist wallets on the monitored chain.
TRADING_DESK = "0xe3ea6B49b5Ef152d444B79be6A2507c36cf400b3"
EXCHANGE_WALLET = "0x04066d83f7ac41c5df28167090a99b0c2779f1ee"
SUSPECT = "0xf5d32545a8107110dc46d86efa7714f994c2dd0b"


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a new directory path in shared scratch space."""
    return output or scratch_folder(spark, "output")
