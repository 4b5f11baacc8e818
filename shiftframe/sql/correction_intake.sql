-- Parsed and checked correction requests, DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
with r as (select distinct * from fix_requests), p as (
  select r.*,
    case when regexp_full_match(r.event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?')
      then coalesce(try_strptime(replace(r.event_time, 'T', ' '), '%Y-%m-%d %H:%M:%S'),
                    try_strptime(replace(r.event_time, 'T', ' '), '%Y-%m-%d %H:%M')) end as lt,
    s.id is not null as known
  from r left join staff s on s.id = r.employee_id
), q as (
  select *,
    case when employee_id is null or employee_id = '' or event_type is null or event_type = ''
              or event_time is null or event_time = '' then 'required'
         when event_type not in ('IN', 'OUT', 'MEAL_START', 'MEAL_END', 'PAID10_START', 'PAID10_END') then 'invalid_type'
         when not known then 'not_found'
         when lt is null then 'invalid_time'
         else 'ok' end as status
  from p
)
select request_id, timezone('UTC', submitted_at) as submitted_at, employee_id, event_type,
  case when status = 'ok' then lt end as local_time,
  case when status = 'ok' then timezone('UTC', timezone('America/Los_Angeles', lt)) end as event_time,
  reason, status
from q
