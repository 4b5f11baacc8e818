-- Stored punches the kiosk rules would have rejected, DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
with ev as (
  select distinct id, employee_id, event_type, event_time,
         cast(timezone('America/Los_Angeles', event_time) as date) as work_date
  from punches
), s as (
  select *,
    arg_max(case when event_type in ('IN', 'OUT') then event_type end,
            case when event_type in ('IN', 'OUT') then (event_time, id) end) over b = 'IN' as c,
    arg_max(case when event_type in ('MEAL_START', 'MEAL_END', 'OUT') then event_type end,
            case when event_type in ('MEAL_START', 'MEAL_END', 'OUT') then (event_time, id) end) over b = 'MEAL_START' as m,
    arg_max(case when event_type in ('PAID10_START', 'PAID10_END', 'OUT') then event_type end,
            case when event_type in ('PAID10_START', 'PAID10_END', 'OUT') then (event_time, id) end) over b = 'PAID10_START' as p,
    count(case when event_type = 'PAID10_END' then 1 end) over b as k
  from ev
  window b as (partition by employee_id, work_date order by event_time, id
               rows between unbounded preceding and 1 preceding)
), r as (
  select *, coalesce(c, false) as cc, coalesce(m, false) as mm, coalesce(p, false) as pp from s
), ru as (
  select id, employee_id, work_date, event_type, timezone('UTC', event_time) as event_time,
    case
      when event_type = 'IN' and cc then 'V1'
      when event_type = 'OUT' and not cc then 'V2'
      when event_type = 'OUT' and mm then 'V3'
      when event_type = 'OUT' and pp then 'V4'
      when event_type = 'MEAL_START' and not cc then 'V5'
      when event_type = 'MEAL_START' and mm then 'V6'
      when event_type = 'MEAL_START' and pp then 'V7'
      when event_type = 'MEAL_END' and not mm then 'V8'
      when event_type = 'PAID10_START' and not cc then 'V9'
      when event_type = 'PAID10_START' and mm then 'V10'
      when event_type = 'PAID10_START' and pp then 'V11'
      when event_type = 'PAID10_START' and k >= 2 then 'V12'
      when event_type = 'PAID10_END' and not pp then 'V13'
    end as rule
  from r
)
select * from ru where rule is not null
