-- Employees, employees with an IN, and distinct punches per local day, DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
with ev as (
  select distinct id, employee_id, event_type, event_time,
         cast(timezone('America/Los_Angeles', event_time) as date) as work_date
  from punches
)
select work_date, count(distinct employee_id) as employees,
  count(distinct case when event_type = 'IN' then employee_id end) as employees_in,
  count(distinct id) as punches
from ev group by work_date
