-- Clock status of every employee on the local day of 2024-11-03 20:00 UTC, DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
with ev as (
  select * from (select distinct id, employee_id, event_type, event_time,
         cast(timezone('America/Los_Angeles', event_time) as date) as work_date
  from punches) where work_date = cast(timezone('America/Los_Angeles', timestamptz '2024-11-03 20:00:00+00') as date)
), st as (
  select employee_id,
    coalesce(arg_max(case when event_type in ('IN', 'OUT') then event_type end,
                     case when event_type in ('IN', 'OUT') then (event_time, id) end) = 'IN', false) as clocked_in,
    coalesce(arg_max(case when event_type in ('MEAL_START', 'MEAL_END', 'OUT') then event_type end,
                     case when event_type in ('MEAL_START', 'MEAL_END', 'OUT') then (event_time, id) end) = 'MEAL_START', false)
      as meal_active,
    coalesce(arg_max(case when event_type in ('PAID10_START', 'PAID10_END', 'OUT') then event_type end,
                     case when event_type in ('PAID10_START', 'PAID10_END', 'OUT') then (event_time, id) end) = 'PAID10_START', false)
      as paid10_active,
    count(case when event_type = 'PAID10_END' then 1 end) as paid10_completed,
    arg_max(event_type, (event_time, id)) as last_event_type,
    timezone('UTC', max(event_time)) as last_event_time
  from ev group by employee_id
)
select s.id as employee_id, s.employee_code,
  coalesce(st.clocked_in, false) as clocked_in, coalesce(st.meal_active, false) as meal_active,
  coalesce(st.paid10_active, false) as paid10_active, coalesce(st.paid10_completed, 0) as paid10_completed,
  case when st.paid10_active then 'On paid 10-min break' when st.meal_active then 'On meal break'
       when st.clocked_in then 'Clocked in' else 'Not clocked in' end as status,
  st.last_event_type, st.last_event_time
from staff s left join st on st.employee_id = s.id
