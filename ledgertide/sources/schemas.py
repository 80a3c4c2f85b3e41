"""Explicit schemas. Readers never infer a schema, so empty or malformed input keeps its columns."""

TRANSACTIONS = """
    block_number bigint, tx_index int, tx_hash string, from_address string, to_address string,
    value_eth decimal(38,18), gas_price_gwei decimal(38,9)"""

TRANSFERS = """
    block_number bigint, log_index int, tx_hash string, token_symbol string,
    from_address string, to_address string, amount decimal(38,6)"""

HEADERS = (
    "block_number bigint, block_hash string, parent_hash string, block_time timestamp"
)

# One row per node response. The payload is stored as received, or is null if the request timed out.
DELIVERIES = """
    delivery_id bigint, requested_block bigint, endpoint string, received_at timestamp,
    payload string"""

EVENT_LOGS = """
    block_number_hex string, log_index_hex string, transaction_hash string,
    contract_address string, topics array<string>, log_data string"""

ENTITIES = "address string, entity_label string, category string"

ENTITY_UPDATES = """
    update_id bigint, address string, effective_block bigint, is_removal boolean,
    entity_label string, category string"""

TOKEN_CONTRACTS = "contract_address string, token_symbol string, token_decimals int"

ADDRESS_LOOKUPS = "lookup_id bigint, address_text string, asked_at timestamp"

WALLET_REVIEWS = (
    "review_id bigint, address string, is_illicit boolean, reviewed_at timestamp"
)

ALERTS = """
    block_number bigint, log_index int, tx_hash string, sender string, receiver string,
    amount decimal(38,6)"""

REJECTS = "delivery_id bigint, block_number bigint, kind string, item_index int, reason string"

# Records nested in a payload. Field names follow the Ethereum JSON-RPC API.
RAW_TRANSACTION = (
    "struct<hash:string, `from`:string, `to`:string, value:string, gasPrice:string>"
)
RAW_LOG = """struct<
    address:string, topics:array<string>, data:string, transactionHash:string, logIndex:string>"""

SCHEMAS_BY_TABLE = {
    "eth_transactions": TRANSACTIONS,
    "token_transfers": TRANSFERS,
    "block_headers": HEADERS,
    "block_feed": DELIVERIES,
    "event_logs": EVENT_LOGS,
    "known_entities": ENTITIES,
    "entity_updates": ENTITY_UPDATES,
    "token_contracts": TOKEN_CONTRACTS,
    "address_lookups": ADDRESS_LOOKUPS,
    "wallet_reviews": WALLET_REVIEWS,
}
