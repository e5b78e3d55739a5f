-- The appointments, with each cancellation attributed by the last entries of its journal.
outcomes AS (
    SELECT * REPLACE (CASE
        WHEN status <> 'Cancelada' THEN status
        WHEN 'Por Solicitud del Usuario' IN [j.cause FOR j IN journal IF j.logged_at = last_logged]
            THEN 'Cancelada por usuario'
        ELSE 'Cancelada por prestador'
    END AS status)
    FROM (SELECT *, list_max([j.logged_at FOR j IN journal]) AS last_logged FROM appointments)
)
