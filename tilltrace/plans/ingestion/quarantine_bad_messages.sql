SELECT seq,
       CASE WHEN raw IS NULL OR regexp_full_match(raw, '[ \t\r\n]*') THEN 'blank'
            WHEN body IS NULL THEN 'bad_json'
            ELSE 'bad_envelope' END AS reason,
       raw
FROM parsed_messages
WHERE NOT well_formed
