-- Decisions on new-employee requests, DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
with r as (select distinct * from hire_requests), v as (
  select r.*,
    r.employee_code is null or r.employee_code = '' or r.full_name is null or r.full_name = ''
      or r.pin is null or r.pin = '' as req,
    r.employee_code in (select employee_code from staff) as taken
  from r
), f as (
  select employee_code, min((submitted_at, request_id)) as first from v where not req and not taken group by employee_code
)
select v.request_id, v.employee_code, v.full_name,
  case when v.req then 'required'
       when v.taken then 'duplicate_code'
       when f.first = (v.submitted_at, v.request_id) then 'created'
       else 'duplicate_code' end as status
from v left join f on f.employee_code = v.employee_code
