-- Reference SQL (DuckDB dialect) over a table named responses: every record on
-- the counting fetch of every usable page, judged by the record and staging
-- rules, with its typed fields.  run_rank is 1 for the latest complete run, 2
-- for the one before, and NULL for a run that is not complete.  The rules are written independently of the Spark
-- expressions, with DuckDB's JSON functions; reasons use the same wording and
-- order so whole rows can be compared.
WITH pages AS (
  SELECT DISTINCT * FROM responses
), classified AS (
  SELECT *,
    CASE WHEN jb IS NULL OR json_type(jb, '$.stat') IS NULL THEN 'bad_response'
         WHEN json_type(jb, '$.stat') = 'VARCHAR' AND json_extract_string(jb, '$.stat') = 'OK'
           THEN CASE WHEN json_type(jb, '$.response') IS NOT NULL THEN 'ok' ELSE 'bad_response' END
         WHEN json_type(jb, '$.code') IS NOT NULL AND json_type(jb, '$.message') IS NOT NULL
           THEN 'api_error'
         ELSE 'bad_response' END AS outcome
  FROM (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                       THEN body::JSON END AS jb FROM pages) j
), usable AS (
  SELECT page_id, snapshot_id, page_no, fetched_at,
         outcome = 'ok' AND json_type(jb, '$.response') = 'ARRAY' AS usable
  FROM classified
), counting AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id, page_no
                                 ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM usable) r
  WHERE rn = 1
), run AS (
  SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id DESC) AS run_rank FROM (
    SELECT snapshot_id FROM counting GROUP BY snapshot_id HAVING bool_and(usable)) c
), bodies AS (
  SELECT p.snapshot_id, run.run_rank, p.page_no, p.page_id, p.body::JSON AS jb
  FROM pages p JOIN counting c ON p.page_id = c.page_id AND c.usable
  LEFT JOIN run ON p.snapshot_id = run.snapshot_id
), records AS (
  SELECT snapshot_id, run_rank, page_no, page_id,
         unnest(range(json_array_length(jb, '$.response')::BIGINT))::INTEGER AS pos,
         unnest(CAST(json_extract(jb, '$.response') AS JSON[])) AS rec
  FROM bodies
), typed AS (
  SELECT *,
    json_type(rec) AS t_rec,
    json_type(rec, '$.phone_id') AS t_phone_id,
    json_type(rec, '$.activated') AS t_activated,
    json_type(rec, '$.capabilities') AS t_capabilities,
    json_type(rec, '$.extension') AS t_extension,
    json_type(rec, '$.last_seen') AS t_last_seen,
    json_type(rec, '$.name') AS t_name,
    json_type(rec, '$.number') AS t_number,
    json_type(rec, '$.platform') AS t_platform,
    json_type(rec, '$.predelay') AS t_predelay,
    json_type(rec, '$.postdelay') AS t_postdelay,
    json_type(rec, '$.sms_passcodes_sent') AS t_sms_passcodes_sent,
    json_type(rec, '$.type') AS t_type,
    json_type(rec, '$.users') AS t_users,
    json_extract_string(rec, '$.phone_id') AS x_phone_id,
    json_extract_string(rec, '$.last_seen') AS x_last_seen,
    json_extract_string(rec, '$.name') AS x_name,
    json_extract_string(rec, '$.number') AS x_number,
    json_extract_string(rec, '$.platform') AS x_platform,
    json_extract_string(rec, '$.type') AS x_type,
    CASE WHEN json_type(rec, '$.users') = 'ARRAY'
         THEN CAST(json_extract(rec, '$.users') AS JSON[]) END AS users
  FROM records
), seen AS (
  SELECT *,
    CASE WHEN t_last_seen NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN x_last_seen END AS seen_text,
    CASE WHEN t_last_seen NOT IN ('NULL', 'OBJECT', 'ARRAY')
         THEN regexp_replace(x_last_seen, '^\s+|\s+$', '', 'g') END AS tt
  FROM typed
), iso AS (
  SELECT *,
    regexp_extract(tt,
      '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$',
      ['y', 'mo', 'd', 'h', 'mi', 's', 'o']) AS p,
    regexp_matches(tt,
      '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$')
      AS is_iso
  FROM seen
), parsed AS (
  SELECT *,
    coalesce(
      CASE WHEN is_iso THEN
        try_strptime(p.y || '-' || p.mo || '-' || p.d || ' ' || coalesce(nullif(p.h, ''), '00')
                     || ':' || coalesce(nullif(p.mi, ''), '00') || ':'
                     || coalesce(nullif(p.s, ''), '00'), '%Y-%m-%d %H:%M:%S')
        - to_seconds(CASE WHEN p.o IN ('', 'Z') THEN 0
                          WHEN substr(p.o, 2, 2)::INTEGER <= 18 AND substr(p.o, 5, 2)::INTEGER < 60
                          THEN (CASE WHEN substr(p.o, 1, 1) = '-' THEN -1 ELSE 1 END)
                               * (substr(p.o, 2, 2)::INTEGER * 3600 + substr(p.o, 5, 2)::INTEGER * 60)
                     END)
      END,
      try_strptime(tt, '%m/%d/%Y %I:%M:%S %p'),
      TIMESTAMP '1900-01-01 00:00:00') AS last_seen
  FROM iso
), judged AS (
  SELECT *,
    CASE
      WHEN t_phone_id IS NULL AND coalesce(t_rec, '') <> 'OBJECT' THEN 'record is not an object'
      WHEN t_phone_id IS NULL THEN 'missing key phone_id'
      WHEN t_activated IS NULL THEN 'missing key activated'
      WHEN t_capabilities IS NULL THEN 'missing key capabilities'
      WHEN t_extension IS NULL THEN 'missing key extension'
      WHEN t_last_seen IS NULL THEN 'missing key last_seen'
      WHEN t_name IS NULL THEN 'missing key name'
      WHEN t_number IS NULL THEN 'missing key number'
      WHEN t_platform IS NULL THEN 'missing key platform'
      WHEN t_predelay IS NULL THEN 'missing key predelay'
      WHEN t_postdelay IS NULL THEN 'missing key postdelay'
      WHEN t_sms_passcodes_sent IS NULL THEN 'missing key sms_passcodes_sent'
      WHEN t_type IS NULL THEN 'missing key type'
      WHEN t_users IS NULL THEN 'missing key users'
      WHEN t_activated <> 'BOOLEAN' THEN 'activated is not a boolean'
      WHEN t_sms_passcodes_sent <> 'BOOLEAN' THEN 'sms_passcodes_sent is not a boolean'
      WHEN t_phone_id IN ('NULL', 'OBJECT', 'ARRAY') THEN 'phone_id is null, an object or an array'
      WHEN t_extension IN ('NULL', 'OBJECT', 'ARRAY') THEN 'extension is null, an object or an array'
      WHEN t_last_seen IN ('NULL', 'OBJECT', 'ARRAY') THEN 'last_seen is null, an object or an array'
      WHEN t_name IN ('NULL', 'OBJECT', 'ARRAY') THEN 'name is null, an object or an array'
      WHEN t_number IN ('NULL', 'OBJECT', 'ARRAY') THEN 'number is null, an object or an array'
      WHEN t_platform IN ('NULL', 'OBJECT', 'ARRAY') THEN 'platform is null, an object or an array'
      WHEN t_predelay IN ('NULL', 'OBJECT', 'ARRAY') THEN 'predelay is null, an object or an array'
      WHEN t_postdelay IN ('NULL', 'OBJECT', 'ARRAY') THEN 'postdelay is null, an object or an array'
      WHEN t_type IN ('NULL', 'OBJECT', 'ARRAY') THEN 'type is null, an object or an array'
      WHEN t_capabilities NOT IN ('NULL', 'ARRAY') THEN 'capabilities is neither null nor an array'
      WHEN t_users NOT IN ('NULL', 'ARRAY') THEN 'users is neither null nor an array'
      WHEN NOT coalesce(list_bool_and(list_transform(users, lambda u:
             json_type(u) = 'OBJECT'
             AND coalesce(json_type(u, '$.user_id') NOT IN ('NULL', 'OBJECT', 'ARRAY'), false)
             AND coalesce(json_type(u, '$.username') NOT IN ('NULL', 'OBJECT', 'ARRAY'), false))),
           true) THEN 'a user lacks a scalar user_id or username'
      WHEN length(x_phone_id) + length(regexp_replace(x_phone_id, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 50
        THEN 'phone_id longer than 50'
      WHEN length(x_name) + length(regexp_replace(x_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 50
        THEN 'name longer than 50'
      WHEN length(x_number) + length(regexp_replace(x_number, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 50
        THEN 'number longer than 50'
      WHEN length(x_platform) + length(regexp_replace(x_platform, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 20
        THEN 'platform longer than 20'
      WHEN length(x_type) + length(regexp_replace(x_type, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 30
        THEN 'type longer than 30'
      WHEN coalesce(list_bool_or(list_transform(users, lambda u:
             length(json_extract_string(u, '$.user_id'))
               + length(regexp_replace(json_extract_string(u, '$.user_id'), '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 50
             OR length(json_extract_string(u, '$.username'))
               + length(regexp_replace(json_extract_string(u, '$.username'), '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 50)),
           false) THEN 'a user_id or username longer than 50'
      WHEN last_seen < TIMESTAMP '1753-01-01 00:00:00'
           AND last_seen <> TIMESTAMP '1900-01-01 00:00:00' THEN 'last_seen before 1753-01-01'
    END AS reason
  FROM parsed
)
SELECT snapshot_id, run_rank, page_no, page_id, pos,
       CASE WHEN t_phone_id NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN x_phone_id END AS device_id,
       reason IS NULL AS accepted, reason,
       CASE WHEN t_activated = 'BOOLEAN' THEN json_extract(rec, '$.activated')::BOOLEAN END
         AS activated,
       seen_text AS last_seen_text, last_seen, x_name AS name, x_number AS number,
       x_platform AS platform, x_type AS type,
       CASE WHEN t_sms_passcodes_sent = 'BOOLEAN'
            THEN json_extract(rec, '$.sms_passcodes_sent')::BOOLEAN END AS sms_passcodes_sent,
       users
FROM judged
