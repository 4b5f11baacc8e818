-- Intake status of kiosk punch requests, DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
with r as (select distinct * from punch_requests)
select r.request_id,
  case when r.employee_code is null or r.employee_code = '' or r.event_type is null or r.event_type = '' then null
       when r.event_type not in ('IN', 'OUT', 'MEAL_START', 'MEAL_END', 'PAID10_START', 'PAID10_END') then null
       else s.id end as employee_id,
  case when r.employee_code is null or r.employee_code = '' or r.event_type is null or r.event_type = '' then 'required'
       when r.event_type not in ('IN', 'OUT', 'MEAL_START', 'MEAL_END', 'PAID10_START', 'PAID10_END') then 'invalid_type'
       when s.id is null then 'not_found'
       when not s.is_active then 'inactive'
       else 'ok' end as status
from r left join staff s on s.employee_code = r.employee_code
