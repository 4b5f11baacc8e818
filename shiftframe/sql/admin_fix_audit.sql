-- Punches fixed or added by administrators, DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
with p as (select distinct * from punches where json_valid(meta) and json_type(meta) = 'OBJECT')
select id, employee_id, event_type, timezone('UTC', event_time) as event_time,
  cast(timezone('America/Los_Angeles', event_time) as date) as work_date,
  case when json_type(meta, '$.reason') is null or json_type(meta, '$.reason') = 'NULL' then null
       when json_type(meta, '$.reason') = 'VARCHAR' then json_extract_string(meta, '$.reason')
       else json_extract(meta, '$.reason')::varchar end as reason,
  timezone('UTC', try_cast(json_extract_string(meta, '$.fixed_at') as timestamptz)) as fixed_at,
  timezone('UTC', created_at) as created_at
from p
where json_extract(meta, '$.admin_fix')::varchar = 'true'
