-- Every request once, its fields typed, checked and normalised; final has one row per request, field_rows one per field.
req AS (
  SELECT request_id, any_value(received_at) AS received_at, any_value(body) AS body
  FROM prediction_requests GROUP BY request_id
),
parsed AS (
  SELECT request_id, received_at, try_cast(body AS JSON) AS j FROM req
),
objects AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object FROM parsed
),
typed AS (
  SELECT *,
    CASE json_type(j, '$.month')
      WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
      WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer' WHEN 'UHUGEINT' THEN 'integer'
      WHEN 'DOUBLE' THEN 'number' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
      ELSE CASE WHEN is_object THEN 'absent' END END AS t_month,
    CASE json_type(j, '$.day')
      WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
      WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer' WHEN 'UHUGEINT' THEN 'integer'
      WHEN 'DOUBLE' THEN 'number' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
      ELSE CASE WHEN is_object THEN 'absent' END END AS t_day,
    CASE json_type(j, '$.day_of_week')
      WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
      WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer' WHEN 'UHUGEINT' THEN 'integer'
      WHEN 'DOUBLE' THEN 'number' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
      ELSE CASE WHEN is_object THEN 'absent' END END AS t_day_of_week,
    CASE json_type(j, '$.airline')
      WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
      WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer' WHEN 'UHUGEINT' THEN 'integer'
      WHEN 'DOUBLE' THEN 'number' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
      ELSE CASE WHEN is_object THEN 'absent' END END AS t_airline,
    CASE json_type(j, '$.origin_airport')
      WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
      WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer' WHEN 'UHUGEINT' THEN 'integer'
      WHEN 'DOUBLE' THEN 'number' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
      ELSE CASE WHEN is_object THEN 'absent' END END AS t_origin_airport,
    CASE json_type(j, '$.destination_airport')
      WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
      WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer' WHEN 'UHUGEINT' THEN 'integer'
      WHEN 'DOUBLE' THEN 'number' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
      ELSE CASE WHEN is_object THEN 'absent' END END AS t_destination_airport,
    CASE json_type(j, '$.scheduled_departure')
      WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
      WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer' WHEN 'UHUGEINT' THEN 'integer'
      WHEN 'DOUBLE' THEN 'number' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
      ELSE CASE WHEN is_object THEN 'absent' END END AS t_scheduled_departure,
    CASE json_type(j, '$.scheduled_arrival')
      WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
      WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer' WHEN 'UHUGEINT' THEN 'integer'
      WHEN 'DOUBLE' THEN 'number' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
      ELSE CASE WHEN is_object THEN 'absent' END END AS t_scheduled_arrival,
    CASE json_type(j, '$.distance')
      WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
      WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer' WHEN 'UHUGEINT' THEN 'integer'
      WHEN 'DOUBLE' THEN 'number' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
      ELSE CASE WHEN is_object THEN 'absent' END END AS t_distance
  FROM objects
),
valued AS (
  SELECT *,
    CASE WHEN t_month = 'string' THEN json_extract_string(j, '$.month') END AS s_month,
    CASE WHEN t_month IN ('integer', 'number') THEN CAST(json_extract(j, '$.month') AS DOUBLE) END AS n_month,
    CASE WHEN t_day = 'string' THEN json_extract_string(j, '$.day') END AS s_day,
    CASE WHEN t_day IN ('integer', 'number') THEN CAST(json_extract(j, '$.day') AS DOUBLE) END AS n_day,
    CASE WHEN t_day_of_week = 'string' THEN json_extract_string(j, '$.day_of_week') END AS s_day_of_week,
    CASE WHEN t_day_of_week IN ('integer', 'number') THEN CAST(json_extract(j, '$.day_of_week') AS DOUBLE) END AS n_day_of_week,
    CASE WHEN t_airline = 'string' THEN json_extract_string(j, '$.airline') END AS s_airline,
    CASE WHEN t_airline IN ('integer', 'number') THEN CAST(json_extract(j, '$.airline') AS DOUBLE) END AS n_airline,
    CASE WHEN t_origin_airport = 'string' THEN json_extract_string(j, '$.origin_airport') END AS s_origin_airport,
    CASE WHEN t_origin_airport IN ('integer', 'number') THEN CAST(json_extract(j, '$.origin_airport') AS DOUBLE) END AS n_origin_airport,
    CASE WHEN t_destination_airport = 'string' THEN json_extract_string(j, '$.destination_airport') END AS s_destination_airport,
    CASE WHEN t_destination_airport IN ('integer', 'number') THEN CAST(json_extract(j, '$.destination_airport') AS DOUBLE) END AS n_destination_airport,
    CASE WHEN t_scheduled_departure = 'string' THEN json_extract_string(j, '$.scheduled_departure') END AS s_scheduled_departure,
    CASE WHEN t_scheduled_departure IN ('integer', 'number') THEN CAST(json_extract(j, '$.scheduled_departure') AS DOUBLE) END AS n_scheduled_departure,
    CASE WHEN t_scheduled_arrival = 'string' THEN json_extract_string(j, '$.scheduled_arrival') END AS s_scheduled_arrival,
    CASE WHEN t_scheduled_arrival IN ('integer', 'number') THEN CAST(json_extract(j, '$.scheduled_arrival') AS DOUBLE) END AS n_scheduled_arrival,
    CASE WHEN t_distance = 'string' THEN json_extract_string(j, '$.distance') END AS s_distance,
    CASE WHEN t_distance IN ('integer', 'number') THEN CAST(json_extract(j, '$.distance') AS DOUBLE) END AS n_distance
  FROM typed
),
converted AS (
  SELECT *,
    CASE t_month
      WHEN 'integer' THEN TRY_CAST(json_extract(j, '$.month') AS BIGINT)
      WHEN 'number' THEN CASE WHEN n_month = floor(n_month) THEN CAST(n_month AS BIGINT) END
      WHEN 'boolean' THEN CASE WHEN CAST(json_extract(j, '$.month') AS BOOLEAN) THEN 1 ELSE 0 END
      WHEN 'string' THEN CASE WHEN regexp_full_match(s_month, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                               AND TRY_CAST(s_month AS DOUBLE) = floor(TRY_CAST(s_month AS DOUBLE))
                              THEN CAST(TRY_CAST(s_month AS DOUBLE) AS BIGINT) END
    END AS i_month,
    CASE t_day
      WHEN 'integer' THEN TRY_CAST(json_extract(j, '$.day') AS BIGINT)
      WHEN 'number' THEN CASE WHEN n_day = floor(n_day) THEN CAST(n_day AS BIGINT) END
      WHEN 'boolean' THEN CASE WHEN CAST(json_extract(j, '$.day') AS BOOLEAN) THEN 1 ELSE 0 END
      WHEN 'string' THEN CASE WHEN regexp_full_match(s_day, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                               AND TRY_CAST(s_day AS DOUBLE) = floor(TRY_CAST(s_day AS DOUBLE))
                              THEN CAST(TRY_CAST(s_day AS DOUBLE) AS BIGINT) END
    END AS i_day,
    CASE t_day_of_week
      WHEN 'integer' THEN TRY_CAST(json_extract(j, '$.day_of_week') AS BIGINT)
      WHEN 'number' THEN CASE WHEN n_day_of_week = floor(n_day_of_week) THEN CAST(n_day_of_week AS BIGINT) END
      WHEN 'boolean' THEN CASE WHEN CAST(json_extract(j, '$.day_of_week') AS BOOLEAN) THEN 1 ELSE 0 END
      WHEN 'string' THEN CASE WHEN regexp_full_match(s_day_of_week, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                               AND TRY_CAST(s_day_of_week AS DOUBLE) = floor(TRY_CAST(s_day_of_week AS DOUBLE))
                              THEN CAST(TRY_CAST(s_day_of_week AS DOUBLE) AS BIGINT) END
    END AS i_day_of_week,
    CASE WHEN t_airline = 'string' THEN length(s_airline) END AS len_airline,
    upper(trim(s_airline, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS norm_airline,
    CASE WHEN t_origin_airport = 'string' THEN length(s_origin_airport) END AS len_origin_airport,
    upper(trim(s_origin_airport, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS norm_origin_airport,
    CASE WHEN t_destination_airport = 'string' THEN length(s_destination_airport) END AS len_destination_airport,
    upper(trim(s_destination_airport, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS norm_destination_airport,
    CASE t_scheduled_departure
      WHEN 'integer' THEN TRY_CAST(json_extract(j, '$.scheduled_departure') AS BIGINT)
      WHEN 'number' THEN CASE WHEN n_scheduled_departure = floor(n_scheduled_departure) THEN CAST(n_scheduled_departure AS BIGINT) END
      WHEN 'boolean' THEN CASE WHEN CAST(json_extract(j, '$.scheduled_departure') AS BOOLEAN) THEN 1 ELSE 0 END
      WHEN 'string' THEN CASE WHEN regexp_full_match(s_scheduled_departure, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                               AND TRY_CAST(s_scheduled_departure AS DOUBLE) = floor(TRY_CAST(s_scheduled_departure AS DOUBLE))
                              THEN CAST(TRY_CAST(s_scheduled_departure AS DOUBLE) AS BIGINT) END
    END AS i_scheduled_departure,
    CASE t_scheduled_arrival
      WHEN 'integer' THEN TRY_CAST(json_extract(j, '$.scheduled_arrival') AS BIGINT)
      WHEN 'number' THEN CASE WHEN n_scheduled_arrival = floor(n_scheduled_arrival) THEN CAST(n_scheduled_arrival AS BIGINT) END
      WHEN 'boolean' THEN CASE WHEN CAST(json_extract(j, '$.scheduled_arrival') AS BOOLEAN) THEN 1 ELSE 0 END
      WHEN 'string' THEN CASE WHEN regexp_full_match(s_scheduled_arrival, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                               AND TRY_CAST(s_scheduled_arrival AS DOUBLE) = floor(TRY_CAST(s_scheduled_arrival AS DOUBLE))
                              THEN CAST(TRY_CAST(s_scheduled_arrival AS DOUBLE) AS BIGINT) END
    END AS i_scheduled_arrival,
    CASE t_distance
      WHEN 'integer' THEN TRY_CAST(json_extract(j, '$.distance') AS BIGINT)
      WHEN 'number' THEN CASE WHEN n_distance = floor(n_distance) THEN CAST(n_distance AS BIGINT) END
      WHEN 'boolean' THEN CASE WHEN CAST(json_extract(j, '$.distance') AS BOOLEAN) THEN 1 ELSE 0 END
      WHEN 'string' THEN CASE WHEN regexp_full_match(s_distance, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                               AND TRY_CAST(s_distance AS DOUBLE) = floor(TRY_CAST(s_distance AS DOUBLE))
                              THEN CAST(TRY_CAST(s_distance AS DOUBLE) AS BIGINT) END
    END AS i_distance
  FROM valued
),
ruled AS (
  SELECT *,
    CASE WHEN t_month IN ('absent', 'null') THEN 'missing' WHEN i_month IS NULL THEN 'type'
         WHEN NOT i_month BETWEEN 1 AND 12 THEN 'range' END AS rule_month,
    CASE WHEN t_day IN ('absent', 'null') THEN 'missing' WHEN i_day IS NULL THEN 'type'
         WHEN NOT i_day BETWEEN 1 AND 31 THEN 'range' END AS rule_day,
    CASE WHEN t_day_of_week IN ('absent', 'null') THEN 'missing' WHEN i_day_of_week IS NULL THEN 'type'
         WHEN NOT i_day_of_week BETWEEN 1 AND 7 THEN 'range' END AS rule_day_of_week,
    CASE WHEN t_airline IN ('absent', 'null') THEN 'missing' WHEN t_airline <> 'string' THEN 'type'
         WHEN NOT len_airline BETWEEN 2 AND 5 THEN 'length'
         WHEN NOT coalesce(regexp_full_match(norm_airline, '[\p{L}\p{N}]+'), false) THEN 'code' END AS rule_airline,
    CASE WHEN t_origin_airport IN ('absent', 'null') THEN 'missing' WHEN t_origin_airport <> 'string' THEN 'type'
         WHEN NOT len_origin_airport BETWEEN 3 AND 5 THEN 'length'
         WHEN NOT coalesce(regexp_full_match(norm_origin_airport, '[\p{L}\p{N}]+'), false) THEN 'code' END AS rule_origin_airport,
    CASE WHEN t_destination_airport IN ('absent', 'null') THEN 'missing' WHEN t_destination_airport <> 'string' THEN 'type'
         WHEN NOT len_destination_airport BETWEEN 3 AND 5 THEN 'length'
         WHEN NOT coalesce(regexp_full_match(norm_destination_airport, '[\p{L}\p{N}]+'), false) THEN 'code' END AS rule_destination_airport,
    CASE WHEN t_scheduled_departure IN ('absent', 'null') THEN 'missing' WHEN i_scheduled_departure IS NULL THEN 'type'
         WHEN NOT i_scheduled_departure BETWEEN 0 AND 2359 THEN 'range'
         WHEN i_scheduled_departure % 100 >= 60 THEN 'hhmm' END AS rule_scheduled_departure,
    CASE WHEN t_scheduled_arrival IN ('absent', 'null') THEN 'missing' WHEN i_scheduled_arrival IS NULL THEN 'type'
         WHEN NOT i_scheduled_arrival BETWEEN 0 AND 2359 THEN 'range'
         WHEN i_scheduled_arrival % 100 >= 60 THEN 'hhmm' END AS rule_scheduled_arrival,
    CASE WHEN t_distance IN ('absent', 'null') THEN 'missing' WHEN i_distance IS NULL THEN 'type'
         WHEN NOT i_distance BETWEEN 1 AND 10000 THEN 'range' END AS rule_distance
  FROM converted
),
field_errs AS (
  SELECT *, CASE WHEN is_object THEN list_filter([{'field': 'month', 'rule': rule_month}, {'field': 'day', 'rule': rule_day}, {'field': 'day_of_week', 'rule': rule_day_of_week}, {'field': 'airline', 'rule': rule_airline}, {'field': 'origin_airport', 'rule': rule_origin_airport}, {'field': 'destination_airport', 'rule': rule_destination_airport}, {'field': 'scheduled_departure', 'rule': rule_scheduled_departure}, {'field': 'scheduled_arrival', 'rule': rule_scheduled_arrival}, {'field': 'distance', 'rule': rule_distance}], lambda e: e.rule IS NOT NULL) END AS field_errors
  FROM ruled
),
crossed AS (
  SELECT *,
    CASE WHEN is_object AND len(field_errors) = 0 THEN norm_origin_airport = norm_destination_airport END AS same_route
  FROM field_errs
),
dated AS (
  SELECT *,
    CASE WHEN is_object AND len(field_errors) = 0 AND NOT same_route
         THEN i_day BETWEEN 1 AND day(last_day(make_date(2024, CAST(greatest(1, least(12, i_month)) AS INTEGER), 1))) END AS day_exists
  FROM crossed
),
checked AS (
  SELECT *,
    CASE WHEN NOT is_object THEN [{'field': 'body', 'rule': 'json'}]
         WHEN len(field_errors) > 0 THEN field_errors
         WHEN same_route THEN [{'field': 'body', 'rule': 'route'}]
         WHEN NOT day_exists THEN [{'field': 'body', 'rule': 'calendar'}]
         ELSE CAST([] AS STRUCT(field VARCHAR, rule VARCHAR)[]) END AS errors
  FROM dated
),
final AS (
  SELECT *, len(errors) = 0 AS valid,
    CASE WHEN valid THEN CAST(i_month AS INTEGER) END AS MONTH,
    CASE WHEN valid THEN CAST(i_day AS INTEGER) END AS DAY,
    CASE WHEN valid THEN CAST(i_day_of_week AS INTEGER) END AS DAY_OF_WEEK,
    CASE WHEN valid THEN norm_airline END AS AIRLINE,
    CASE WHEN valid THEN norm_origin_airport END AS ORIGIN_AIRPORT,
    CASE WHEN valid THEN norm_destination_airport END AS DESTINATION_AIRPORT,
    CASE WHEN valid THEN CAST(i_scheduled_departure AS INTEGER) END AS SCHEDULED_DEPARTURE,
    CASE WHEN valid THEN CAST(i_scheduled_arrival AS INTEGER) END AS SCHEDULED_ARRIVAL,
    CASE WHEN valid THEN CAST(i_distance AS INTEGER) END AS DISTANCE
  FROM checked
),
valid_rows AS (
  SELECT request_id, MONTH, DAY, DAY_OF_WEEK, AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT,
         SCHEDULED_DEPARTURE, SCHEDULED_ARRIVAL, DISTANCE FROM final WHERE valid
),
field_rows AS (
  SELECT request_id, unnest([{'field': 'month', 'json_type': t_month, 'string_value': s_month, 'number_value': n_month, 'int_value': i_month, 'length': NULL::BIGINT, 'norm': NULL::VARCHAR, 'rule': rule_month}, {'field': 'day', 'json_type': t_day, 'string_value': s_day, 'number_value': n_day, 'int_value': i_day, 'length': NULL::BIGINT, 'norm': NULL::VARCHAR, 'rule': rule_day}, {'field': 'day_of_week', 'json_type': t_day_of_week, 'string_value': s_day_of_week, 'number_value': n_day_of_week, 'int_value': i_day_of_week, 'length': NULL::BIGINT, 'norm': NULL::VARCHAR, 'rule': rule_day_of_week}, {'field': 'airline', 'json_type': t_airline, 'string_value': s_airline, 'number_value': n_airline, 'int_value': NULL::BIGINT, 'length': len_airline, 'norm': norm_airline, 'rule': rule_airline}, {'field': 'origin_airport', 'json_type': t_origin_airport, 'string_value': s_origin_airport, 'number_value': n_origin_airport, 'int_value': NULL::BIGINT, 'length': len_origin_airport, 'norm': norm_origin_airport, 'rule': rule_origin_airport}, {'field': 'destination_airport', 'json_type': t_destination_airport, 'string_value': s_destination_airport, 'number_value': n_destination_airport, 'int_value': NULL::BIGINT, 'length': len_destination_airport, 'norm': norm_destination_airport, 'rule': rule_destination_airport}, {'field': 'scheduled_departure', 'json_type': t_scheduled_departure, 'string_value': s_scheduled_departure, 'number_value': n_scheduled_departure, 'int_value': i_scheduled_departure, 'length': NULL::BIGINT, 'norm': NULL::VARCHAR, 'rule': rule_scheduled_departure}, {'field': 'scheduled_arrival', 'json_type': t_scheduled_arrival, 'string_value': s_scheduled_arrival, 'number_value': n_scheduled_arrival, 'int_value': i_scheduled_arrival, 'length': NULL::BIGINT, 'norm': NULL::VARCHAR, 'rule': rule_scheduled_arrival}, {'field': 'distance', 'json_type': t_distance, 'string_value': s_distance, 'number_value': n_distance, 'int_value': i_distance, 'length': NULL::BIGINT, 'norm': NULL::VARCHAR, 'rule': rule_distance}]) AS fc
  FROM final WHERE is_object
)
