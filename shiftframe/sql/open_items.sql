-- Open punches per employee and local day, DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
with ev as (
  select distinct id, employee_id, event_type, event_time,
         cast(timezone('America/Los_Angeles', event_time) as date) as work_date
  from punches
), o as (
  select employee_id, work_date,
    coalesce(arg_max(case when event_type in ('IN', 'OUT') then event_type end,
                     case when event_type in ('IN', 'OUT') then (event_time, id) end) = 'IN', false) as missing_out,
    coalesce(arg_max(case when event_type in ('MEAL_START', 'MEAL_END') then event_type end,
                     case when event_type in ('MEAL_START', 'MEAL_END') then (event_time, id) end) = 'MEAL_START', false)
      as missing_meal_end,
    coalesce(arg_max(case when event_type in ('PAID10_START', 'PAID10_END') then event_type end,
                     case when event_type in ('PAID10_START', 'PAID10_END') then (event_time, id) end) = 'PAID10_START', false)
      as missing_paid10_end,
    timezone('UTC', max(case when event_type = 'IN' then event_time end)) as last_in_time,
    timezone('UTC', max(case when event_type = 'MEAL_START' then event_time end)) as last_meal_start,
    timezone('UTC', max(case when event_type = 'PAID10_START' then event_time end)) as last_paid10_start
  from ev group by employee_id, work_date
)
select *, case when missing_out or missing_meal_end or missing_paid10_end
  then concat_ws(', ', case when missing_out then 'Missing OUT' end,
                       case when missing_meal_end then 'Missing MEAL_END' end,
                       case when missing_paid10_end then 'Missing PAID10_END' end)
  else 'No missing punches found' end as missing_label
from o
