-- Punch history of every employee, DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
select distinct employee_id, id, event_type, timezone('UTC', event_time) as event_time, meta
from punches
where employee_id in (select id from staff)
