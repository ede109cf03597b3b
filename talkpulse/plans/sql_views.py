"""DuckDB SQL that restates the decoding rules, for testing the Spark jobs.

Each constant is a ``WITH`` prelude over the captured tables (registered as
views under their own names).  Query modules append the body that states
what their job returns.  Times are returned as UTC timestamps without zone.
"""

# Rows sharing (partition, offset) are one message; decoded registrations.
REGISTRATIONS_CTE = r"""
reg_msgs AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
         try(decode(value)) AS txt, value IS NULL AS is_null, topic
  FROM registration_messages
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
),
reg_obj AS (
  SELECT * EXCLUDE (txt),
         CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS txt
  FROM reg_msgs
),
registrations AS (
  SELECT "partition", "offset", "timestamp",
         json_extract_string(txt, '$.session_id') AS session_id,
         json_extract_string(txt, '$.reg_ts') AS reg_ts,
         CASE WHEN regexp_full_match(json_extract_string(txt, '$.reg_ts'),
                                     '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN date_trunc('millisecond', try_strptime(json_extract_string(txt, '$.reg_ts'),
                                     ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])) END AS ts
  FROM reg_obj WHERE txt IS NOT NULL
)"""

# Decoded catalog rows of the sessions topic.
CATALOG_CTE = r"""
cat_msgs AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
         try(decode(value)) AS txt, value IS NULL AS is_null, topic
  FROM session_messages
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
),
cat_obj AS (
  SELECT * EXCLUDE (txt),
         CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS txt
  FROM cat_msgs
),
catalog AS (
  SELECT "partition", "offset", "timestamp",
         json_extract_string(txt, '$.id') AS id,
         json_extract_string(txt, '$.date') AS "date",
         json_extract_string(txt, '$.speaker') AS speaker,
         json_extract_string(txt, '$.title') AS title
  FROM cat_obj WHERE txt IS NOT NULL
),
current_catalog AS (
  SELECT id, "date", speaker, title, "timestamp" AS last_ts
  FROM catalog WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)"""

# Records of the popularity changelog.
CHANGELOG_CTE = r"""
cl_msgs AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", topic,
         try(decode("key")) AS key_text, try(decode(value)) AS line
  FROM popularity_changelog
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
),
changelog AS (
  SELECT *,
         CASE WHEN key_text IS NOT NULL AND json_valid(key_text) THEN json_extract_string(key_text, '$.session_id') END AS session_id,
         CASE WHEN line IS NOT NULL AND json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS obj
  FROM cl_msgs
),
samples AS (
  SELECT "partition", "offset", "timestamp", key_text,
         json_extract_string(obj, '$.session_id') AS l_session_id,
         json_extract_string(obj, '$.date') AS l_date,
         json_extract_string(obj, '$.speaker') AS l_speaker,
         json_extract_string(obj, '$.title') AS l_title,
         try_cast(json_extract_string(obj, '$.registrations') AS DOUBLE) AS v
  FROM changelog
  WHERE obj IS NOT NULL AND topic = 'sessions-popularity'
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)
