-- Cleaned and decoded forms of the tables. Every definition is placed after this clause.
WITH transfer_rows AS (
    SELECT * REPLACE (
        '0x' || lower(right(tx_hash, 64)) AS tx_hash,
        lower(from_address) AS from_address,
        lower(to_address) AS to_address)
    FROM token_transfers
), transaction_rows AS (
    SELECT * REPLACE (
        '0x' || lower(right(tx_hash, 64)) AS tx_hash,
        lower(from_address) AS from_address,
        lower(to_address) AS to_address)
    FROM eth_transactions
), transfers AS (
    SELECT DISTINCT *, block_number::HUGEINT * 4294967296 + log_index AS moment FROM transfer_rows
), transactions AS (
    SELECT DISTINCT * FROM transaction_rows
), payments AS (
    SELECT * FROM transfers WHERE amount > 0 AND from_address <> to_address
), unlisted_payments AS (
    SELECT * FROM payments
    WHERE from_address NOT IN (SELECT address FROM known_entities)
      AND to_address NOT IN (SELECT address FROM known_entities)
), legs AS (
    SELECT *, from_address AS wallet_address, to_address AS counterparty, true AS is_sender,
           amount AS sent, 0 AS received
    FROM transfers
    UNION ALL
    SELECT *, to_address, from_address, false, 0, amount FROM transfers
), risky_entities AS (
    SELECT * FROM known_entities WHERE category IN ('mixer', 'sanctioned', 'theft')
), block_days AS (
    SELECT block_number, make_timestamp(epoch_us(block_time))::DATE AS day FROM block_headers
), lookups AS (
    SELECT *, regexp_replace(
        lower(address_text), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS address
    FROM address_lookups
), valid_edits AS (
    SELECT * FROM (
        SELECT DISTINCT * REPLACE (regexp_replace(
            lower(address), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS address)
        FROM entity_updates
    )
    WHERE address SIMILAR TO '0x[0-9a-f]{40}' AND (is_removal OR entity_label IS NOT NULL)
), deliveries AS (
    SELECT *,
           (document ->> 'number')::BIGINT AS block_number,
           document ->> 'hash' AS block_hash,
           document ->> 'parentHash' AS parent_hash,
           (document ->> 'timestamp')::BIGINT AS block_seconds,
           (document ->> 'logs') IS NOT NULL AS has_logs
    FROM (SELECT *, try_cast(payload AS JSON) AS document FROM block_feed)
), blocks AS (
    SELECT * FROM deliveries WHERE block_number IS NOT NULL
), checked_transactions AS (
    SELECT delivery_id, requested_block, block_number, tx_index::INTEGER AS tx_index,
           lower(tx ->> 'hash') AS hash_text,
           lower(tx ->> 'from') AS from_address,
           lower(tx ->> 'to') AS to_address,
           lower(tx ->> 'value') AS value_text,
           lower(tx ->> 'gasPrice') AS price_text,
           CASE WHEN (hash_text SIMILAR TO '(0x)?[0-9a-f]{64}') IS NOT TRUE THEN 'hash'
                WHEN (from_address SIMILAR TO '0x[0-9a-f]{40}') IS NOT TRUE THEN 'from'
                WHEN (to_address SIMILAR TO '0x[0-9a-f]{40}') IS FALSE THEN 'to'
                WHEN (value_text SIMILAR TO '0x[0-9a-f]{1,64}'
                      AND length(ltrim(value_text[3:], '0')) <= 31) IS NOT TRUE THEN 'value'
                WHEN (price_text SIMILAR TO '0x[0-9a-f]{1,64}'
                      AND length(ltrim(price_text[3:], '0')) <= 31) IS NOT TRUE THEN 'gasPrice'
           END AS fault
    FROM (
        SELECT delivery_id, requested_block, block_number,
               unnest(document -> '$.transactions[*]') AS tx,
               generate_subscripts(document -> '$.transactions[*]', 1) - 1 AS tx_index
        FROM blocks
    )
), feed_transactions AS (
    SELECT delivery_id, block_number, tx_index, '0x' || right(hash_text, 64) AS tx_hash,
           from_address, to_address,
           (wei[1][:-19] || '.' || wei[1][-18:])::DECIMAL(38, 18) AS value_eth,
           (wei[2][:-10] || '.' || wei[2][-9:])::DECIMAL(38, 9) AS gas_price_gwei
    FROM (
        SELECT *, CASE WHEN fault IS NULL THEN [
            lpad(unhex(lpad(ltrim(text[3:], '0'), 32, '0'))::BIT::HUGEINT::VARCHAR, 38, '0')
            FOR text IN [value_text, price_text]] END AS wei
        FROM checked_transactions WHERE fault IS NULL
    )
), raw_logs AS (
    -- The feed's logs have a delivery, and those of the export have none.
    SELECT delivery_id, requested_block, block_number, (log ->> 'logIndex')::INTEGER AS log_index,
           lower(log ->> 'transactionHash') AS hash_text,
           lower(log ->> 'address') AS contract_address,
           [lower(topic) FOR topic IN (log ->> '$.topics[*]')] AS topics,
           lower(log ->> 'data') AS data_text
    FROM (
        SELECT delivery_id, requested_block, block_number, unnest(document -> '$.logs[*]') AS log
        FROM blocks
    )
    UNION ALL
    SELECT DISTINCT NULL, NULL, block_number_hex::BIGINT, log_index_hex::INTEGER,
           lower(transaction_hash), lower(contract_address), [lower(topic) FOR topic IN topics],
           lower(log_data)
    FROM event_logs
), transfer_logs AS (
    SELECT *,
           CASE WHEN (topics[2] SIMILAR TO '0x[0-9a-f]{64}'
                      AND topics[3] SIMILAR TO '0x[0-9a-f]{64}') IS NOT TRUE THEN 'topics'
                WHEN (data_text SIMILAR TO '0x[0-9a-f]{1,64}'
                      AND length(ltrim(data_text[3:], '0')) <= 31) IS NOT TRUE THEN 'data'
                WHEN (hash_text SIMILAR TO '(0x)?[0-9a-f]{64}') IS NOT TRUE THEN 'transactionHash'
           END AS fault,
           contract_address = '0x7e32b55fb75023c356f7e70d789f72320f16443f' AS is_usdt
    FROM raw_logs
    WHERE len(topics) = 3
      AND topics[1] = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
), decoded_logs AS (
    SELECT delivery_id, block_number, log_index, '0x' || right(hash_text, 64) AS tx_hash,
           contract_address, is_usdt,
           '0x' || right(topics[2], 40) AS from_address, '0x' || right(topics[3], 40) AS to_address,
           CASE WHEN fault IS NULL THEN lpad(
               unhex(lpad(ltrim(data_text[3:], '0'), 32, '0'))::BIT::HUGEINT::VARCHAR, 38, '0')
           END AS digits
    FROM transfer_logs WHERE fault IS NULL
), usdt_logs AS (
    SELECT delivery_id, block_number, log_index, tx_hash, 'USDT' AS token_symbol, from_address,
           to_address, (digits[:-7] || '.' || digits[-6:])::DECIMAL(38, 6) AS amount
    FROM decoded_logs WHERE is_usdt
), feed_transfers AS (
    SELECT * FROM usdt_logs WHERE delivery_id IS NOT NULL
)
