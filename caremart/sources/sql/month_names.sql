month_names AS (
    SELECT * FROM unnest([
        'enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre',
        'octubre', 'noviembre', 'diciembre'
    ]) WITH ORDINALITY AS names(month_name, month_no)
)
