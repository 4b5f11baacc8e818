-- Public employee directory, DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
select id, employee_code, full_name, is_active, timezone('UTC', created_at) as created_at,
  case when is_active then 'Yes' else 'No' end as active_label,
  employee_code || ' — ' || full_name || case when is_active then '' else ' (inactive)' end as label
from staff
