-- Shifts crossing local midnight, DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
with ev as (
  select distinct id, employee_id, event_type, event_time,
         cast(timezone('America/Los_Angeles', event_time) as date) as work_date
  from punches
), io as (
  select employee_id, work_date,
    arg_max(event_type, (event_time, id)) as last_ty, max(event_time) as last_t,
    arg_min(event_type, (event_time, id)) as first_ty, min(event_time) as first_t
  from ev where event_type in ('IN', 'OUT') group by employee_id, work_date
)
select a.employee_id, a.work_date, timezone('UTC', a.last_t) as in_time, timezone('UTC', b.first_t) as out_time,
  epoch_us(b.first_t) - epoch_us(a.last_t) as span_us
from io a join io b on a.employee_id = b.employee_id and b.work_date = a.work_date + 1
where a.last_ty = 'IN' and b.first_ty = 'OUT'
