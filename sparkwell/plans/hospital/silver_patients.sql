WITH t AS (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM patient_master),
r AS (SELECT p.*, concat_ws('||', *COLUMNS(t.*)) AS txt, row_number() OVER () AS pos
      FROM patient_master p POSITIONAL JOIN t),
d AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY txt ORDER BY pos) = 1),
q AS (
  SELECT *,
    concat_ws(',',
      CASE WHEN patient_id IS NULL OR patient_id = '' THEN 'patient_id' END,
      CASE WHEN first_name IS NULL OR first_name = '' THEN 'first_name' END,
      CASE WHEN last_name IS NULL OR last_name = '' THEN 'last_name' END,
      CASE WHEN dob IS NULL THEN 'dob' END,
      CASE WHEN insurance_provider IS NULL OR insurance_provider = '' THEN 'insurance_provider' END) AS missing,
    (CASE WHEN patient_id IS NULL OR patient_id = '' THEN 0 ELSE 1 END
     + CASE WHEN first_name IS NULL OR first_name = '' THEN 0 ELSE 1 END
     + CASE WHEN last_name IS NULL OR last_name = '' THEN 0 ELSE 1 END
     + CASE WHEN dob IS NULL THEN 0 ELSE 1 END
     + CASE WHEN insurance_provider IS NULL OR insurance_provider = '' THEN 0 ELSE 1 END) AS present
  FROM d)
SELECT patient_id, first_name, last_name, gender, address, city, state, zip, insurance_provider, insurance_id,
       blood_type, chronic_conditions, registration_date,
       sha256(ssn) AS ssn_hash, sha256(strftime(dob, '%Y-%m-%d')) AS dob_hash, sha256(phone) AS phone_hash,
       CAST(year(dob) AS INTEGER) AS birth_year,
       CASE WHEN missing = '' AND insurance_provider NOT IN ('Northwind Health Plan', 'Crescent Mutual',
              'Bluepeak Assurance', 'Harborview Care', 'Federal Senior Plan', 'State Family Plan', 'Pinecrest Benefits')
            THEN 'invalid_insurance_provider' ELSE missing END AS _dq_failure_reason,
       CAST(present * 200 AS DOUBLE) / 1000 AS _dq_score, missing = '' AS _dq_passed,
       true AS _is_current, 1 AS _record_version
FROM q
