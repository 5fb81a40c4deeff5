WITH layouts(file_name, columns) AS (VALUES
    ('Менеджеры.txt', 'id,name'),
    ('Клиенты.txt', 'id,name,accumulated_amount,accumulated_amount_dup,birth_date,is_active,last_updated,group_id'),
    ('ГруппыКлиентов.txt', 'id,name'),
    ('Сотрудники.txt', 'id,name'),
    ('ТорговыеТочки.txt', 'id,name,manager_id'),
    ('Номенклатура.txt', 'id,name'),
    ('Скидки.txt', 'id,name'),
    ('Идентификаторы.txt', 'customer_id,identifier'),
    ('ПродажаЗаголовок.txt', 'full_date,date,hour,store_id,amount,amount_before_discount,employee_id,customer_id,discount_percent,id,duration'),
    ('ПродажаСтроки.txt', 'transaction_id,product_id,quantity,price_before_discount,price,discount_id'),
    ('НачисленныеБонусы.txt', 'customer_id,transaction_id,amount,date'),
    ('СписанныеБонусы.txt', 'customer_id,transaction_id,amount,date'),
    ('ОстаткиНаБонусномСчете.txt', 'customer_id,balance')
), deliveries AS (
    SELECT DISTINCT tenant_code, batch_id FROM export_lines
), files AS (
    SELECT tenant_code, batch_id, file_name, count(*) AS line_count, sum(octet_length(raw) + 1) AS size_bytes,
           max(exported_at) AS modified_at
    FROM export_lines GROUP BY 1, 2, 3
)
SELECT d.tenant_code, d.batch_id, l.file_name, f.line_count IS NOT NULL AS present,
       coalesce(f.line_count, 0) AS line_count, CAST(coalesce(f.size_bytes, 0) AS BIGINT) AS size_bytes,
       f.modified_at, l.columns
FROM deliveries d CROSS JOIN layouts l
LEFT JOIN files f ON f.tenant_code = d.tenant_code AND f.batch_id = d.batch_id AND f.file_name = l.file_name
