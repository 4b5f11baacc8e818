-- Admin day view of every employee's punches, DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
select distinct employee_id, cast(timezone('America/Los_Angeles', event_time) as date) as work_date, id, event_type,
  timezone('UTC', event_time) as event_time,
  strftime(timezone('America/Los_Angeles', event_time), '%-I:%M %p') as time_label
from punches
where employee_id in (select id from staff)
