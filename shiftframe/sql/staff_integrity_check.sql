-- Employee rows breaking the table's constraints, DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
with s as (
  select *, count(*) over (partition by id) as n_id, count(*) over (partition by employee_code) as n_code from staff
)
select id, employee_code, 'missing_value' as "check" from s
where id is null or employee_code is null or full_name is null or pin_hash is null or is_active is null
   or created_at is null or updated_at is null
union all select id, employee_code, 'repeated_id' from s where id is not null and n_id > 1
union all select id, employee_code, 'repeated_code' from s where employee_code is not null and n_code > 1
