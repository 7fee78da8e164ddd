"""Status names and other literals that the report compares exactly.

Tracker status names are Russian words; they are matched byte for byte, so a
trailing space or a different case is a different status.
"""

NEW = "Новая"  # New: initial status, a stay from New counts from creation
IN_PROGRESS = "В работе"  # In progress
DONE = "Выполнено"  # Done: from-side of a return
RETURNED = "Возвращено"  # Returned: to-side of a return
CLOSED = "Закрыто"  # Closed: selects the monthly cohort and sets the close date

# Default cohort filters of the monthly download.
REPORTED_PROJECTS = ("SUPP", "MPDOM")
EXCLUDED_ISSUE_TYPE = "Sub-task"
TEST_LABEL = "тест"
RESULT_CAP = 200000

# Business day: opens at 09:00 and lasts nine hours, no break.
DAY_OPEN_SECONDS = 9 * 3600
DAY_LENGTH_SECONDS = 9 * 3600

# The twelve columns of the report, in export order.
REPORT_COLUMNS = (
    "id",
    "issue_key",
    "person_name",
    "start_time",
    "status",
    "stop_time",
    "return_check",
    "close_date",
    "wrk_t_minstr",
    "minstr_stat",
    "wrk_t_all",
    "work_stat",
)
