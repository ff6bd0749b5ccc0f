WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, payload_bytes,
       -- Five hexadecimal digits make four of base 32.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               (CAST('0x' || substr(hex_digest, digit // 4 * 5 + 1, 5) AS BIGINT) >> (15 - digit % 4 * 5)) % 32 + 1
           ] FOR digit IN range(32)
       ], '') AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
