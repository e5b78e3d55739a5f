WITH billing AS (
    SELECT classification, month, sum(amount) AS billed,
           count(DISTINCT client) FILTER (amount IS NOT NULL) AS clients
    FROM ({{plans.finance.billing_sheets_load}})
    GROUP BY ALL
),
budgets AS (
    SELECT classification, date_trunc('month', goal.month)::DATE AS month, amount AS budget
    FROM ({{plans.finance.commercial_budget_load}}) AS goal
    JOIN (SELECT DISTINCT upload_id, landed_at FROM sheet_rows) USING (upload_id)
    WHERE goal.month IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY classification, date_trunc('month', goal.month)
        ORDER BY landed_at DESC, upload_id DESC, row_no, cell_no) = 1
),
months AS (
    SELECT coalesce(a.classification, b.classification) AS classification,
           coalesce(a.month, b.month) AS month, coalesce(billed, 0) AS billed,
           coalesce(clients, 0) AS clients, budget
    FROM billing AS a FULL JOIN budgets AS b
        ON a.classification IS NOT DISTINCT FROM b.classification AND a.month = b.month
)
SELECT *, billed / nullif(budget, 0) AS attainment, sum(billed) OVER so_far AS billed_ytd,
       coalesce(sum(budget) OVER so_far, 0)::BIGINT AS budget_ytd
FROM months
WINDOW so_far AS (PARTITION BY classification, year(month) ORDER BY month)
