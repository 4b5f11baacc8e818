-- Punches left after deleting every deactivated employee, DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
select distinct id, employee_id, event_type, timezone('UTC', event_time) as event_time, kiosk_id, meta,
  timezone('UTC', created_at) as created_at
from punches
where employee_id not in (select id from staff where not is_active)
