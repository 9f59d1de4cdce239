WITH records AS (
    SELECT message_id, try_cast(doc AS MAP(VARCHAR, VARCHAR)) AS record
    FROM (SELECT message_id, try_cast(payload AS JSON) AS doc FROM raw_messages WHERE topic = 'audit.sealed')
    WHERE json_type(doc) = 'OBJECT'
),
pads AS (
    SELECT
        unhex(string_agg(printf('%02x', xor(byte, 54)), '' ORDER BY place)) AS inner_pad,
        unhex(string_agg(printf('%02x', xor(byte, 92)), '' ORDER BY place)) AS outer_pad
    FROM (SELECT place, ascii('test-key'[place]) AS byte FROM range(1, 65) AS block(place))
),
canonical AS (
    SELECT
        *,
        [e FOR e IN map_entries(record) IF e.key NOT IN ('blockchain_hash', 'audit_trail_signature')] AS entries,
        array_to_string([
            if(unicode(letter) < 127, letter, printf('\u%04x', unicode(letter)))
            FOR letter IN string_split(to_json(map_from_entries(list_sort(entries)))::VARCHAR, '')], '') AS content,
        'v1.0:' || record['blockchain_hash'] || ':' || record['timestamp']
            || ':' || coalesce(record['farm_id'], 'UNKNOWN') AS signed
    FROM records
)
SELECT
    message_id,
    coalesce(record['blockchain_hash'] = sha256(content), false) AS hash_ok,
    coalesce(record['audit_trail_signature'] = sha256(outer_pad || unhex(sha256(inner_pad || encode(signed)))), false)
        AS signature_ok,
    NOT (hash_ok AND signature_ok) AS tampered
FROM canonical, pads
