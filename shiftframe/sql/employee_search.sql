-- Employees matching 't00000' in code or name, first 50 by code, DuckDB dialect, over the whole history unless noted.
-- Instants are UTC TIMESTAMP, durations BIGINT microseconds.
select id, employee_code, full_name, is_active, timezone('UTC', created_at) as created_at
from staff
where employee_code ilike '%t00000%' or full_name ilike '%t00000%'
order by employee_code collate "c"
limit 50
