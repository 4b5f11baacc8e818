-- Completed meal and paid breaks, DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
with ev as (
  select distinct id, employee_id, event_type, event_time,
         cast(timezone('America/Los_Angeles', event_time) as date) as work_date
  from punches
), f as (
  select *,
    lead(event_type) over w as next_type,
    lead(event_time) over w as next_time,
    min(case when event_type = 'OUT' then event_time end)
      over (w rows between 1 following and unbounded following) as next_out,
    min(case when event_type = 'IN' then event_time end)
      over (w rows between 1 following and unbounded following) as next_in
  from ev
  window w as (partition by employee_id, work_date order by event_time, id)
)
select employee_id, work_date,
  case when event_type = 'MEAL_START' then 'MEAL' else 'PAID10' end as break_type,
  id as start_event_id, timezone('UTC', event_time) as start_time, timezone('UTC', next_time) as end_time,
  epoch_us(next_time) - epoch_us(event_time) as duration_us,
  cast(case when event_type = 'PAID10_START'
       then greatest(epoch_us(next_time) - epoch_us(event_time) - 600000000, 0) else 0 end as bigint) as overage_us
from f
where (event_type = 'MEAL_START' and next_type = 'MEAL_END')
   or (event_type = 'PAID10_START' and next_type = 'PAID10_END')
