-- Dry run of every valid correction against the distinct stored punches, DuckDB dialect.
-- Instants are UTC TIMESTAMP.
with r as (select distinct * from fix_requests), p as (
  select r.*,
    case when regexp_full_match(r.event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?')
      then coalesce(try_strptime(replace(r.event_time, 'T', ' '), '%Y-%m-%d %H:%M:%S'),
                    try_strptime(replace(r.event_time, 'T', ' '), '%Y-%m-%d %H:%M')) end as lt
  from r
), ok as (
  select request_id, employee_id, event_type, lt, timezone('America/Los_Angeles', lt) as instant
  from p
  where employee_id is not null and employee_id <> '' and event_type is not null and event_type <> ''
    and event_time is not null and event_time <> ''
    and event_type in ('IN', 'OUT', 'MEAL_START', 'MEAL_END', 'PAID10_START', 'PAID10_END')
    and employee_id in (select id from staff) and lt is not null
), t as (
  select ok.request_id, arg_max(s.id, (s.event_time, s.id)) as target_id, max(s.event_time) as target_time
  from ok join (select distinct id, employee_id, event_type, event_time from punches) s
    on s.employee_id = ok.employee_id and s.event_type = ok.event_type
   and cast(timezone('America/Los_Angeles', s.event_time) as date) = cast(ok.lt as date)
  group by ok.request_id
)
select ok.request_id, case when t.target_id is null then 'inserted' else 'updated' end as action,
  t.target_id, timezone('UTC', t.target_time) as target_time, timezone('UTC', ok.instant) as new_time
from ok left join t using (request_id)
