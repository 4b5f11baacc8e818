-- All punches of local day 2024-11-03 (25 hours), DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
select distinct id, employee_id, event_type, timezone('UTC', event_time) as event_time, kiosk_id,
  cast(timezone('America/Los_Angeles', event_time) as date) as work_date
from punches
where cast(timezone('America/Los_Angeles', event_time) as date) = date '2024-11-03'
