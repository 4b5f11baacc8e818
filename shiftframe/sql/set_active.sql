-- Activation changes, fix time 2025-01-20 00:00 UTC, DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
with r as (select distinct * from activation_requests), v as (
  select r.* from r join staff s on s.id = r.employee_id where r.is_active in ('true', 'false')
)
select employee_id as id, arg_max(is_active, (submitted_at, request_id)) = 'true' as is_active,
  timestamp '2025-01-20 00:00:00' as updated_at
from v group by employee_id
