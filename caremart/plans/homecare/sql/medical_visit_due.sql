WITH {{month_names}},
admissions AS (
    SELECT *, (
        SELECT arg_max(recorded_at, event_id)::DATE FROM care_events AS e
        WHERE e.patient_id = c.patient_id AND action_code = 83
          AND recorded_at::DATE <= last_day(c.started_at)
    ) AS visit_on
    FROM encounters AS c WHERE class_code = 1
)
SELECT encounter_id, month_name, (discharged_at::DATE - started_at::DATE)::INT AS stay_days,
       visit_on, (visit_on + INTERVAL 1 MONTH)::DATE AS due_on,
       date_diff('month', visit_on, started_at)::INT AS months_since
FROM admissions JOIN month_names ON month_no = month(started_at)
