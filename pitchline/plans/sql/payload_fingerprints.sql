SELECT source, partition_key, run_date, received_at, status, sha256(body) AS content_sha256,
    octet_length(body)::BIGINT AS uncompressed_bytes
FROM feed_landing WHERE body IS NOT NULL
