SELECT DISTINCT schedule_id, exam_code, name AS exam
FROM (SELECT schedule_id, unnest(exam_codes) AS exam_code FROM agenda_slots)
JOIN code_lists ON kind = 'exam' AND code = exam_code
