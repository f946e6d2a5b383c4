"""Column names of the landed survey table and the groups they fall into."""

from pyspark.sql import types as T

# The forty survey answer columns, in export order.
SURVEY_COLUMNS = [
    "respondent", "hobby", "open_source", "country", "student", "employment",
    "formal_education", "undergrad_major", "company_size", "dev_type", "years_coding",
    "years_coding_prof", "job_satisfaction", "career_satisfaction", "hope_five_years",
    "job_search_status", "last_new_job", "update_cv", "currency", "salary", "salary_type",
    "converted_salary", "currency_symbol", "communication_tools", "language_worked_with",
    "language_desire_next_year", "database_worked_with", "platform_worked_with",
    "framework_worked_with", "ide", "operating_system", "number_monitors", "methodology",
    "version_control", "hours_computer", "exercise", "gender", "age", "dependents",
    "survey_too_long",
]

# Column titles as they appear in the header line of each exported file.
SURVEY_TITLES = {
    "respondent": "Respondent", "hobby": "Hobby", "open_source": "OpenSource",
    "country": "Country", "student": "Student", "employment": "Employment",
    "formal_education": "FormalEducation", "undergrad_major": "UndergradMajor",
    "company_size": "CompanySize", "dev_type": "DevType", "years_coding": "YearsCoding",
    "years_coding_prof": "YearsCodingProf", "job_satisfaction": "JobSatisfaction",
    "career_satisfaction": "CareerSatisfaction", "hope_five_years": "HopeFiveYears",
    "job_search_status": "JobSearchStatus", "last_new_job": "LastNewJob",
    "update_cv": "UpdateCV", "currency": "Currency", "salary": "Salary",
    "salary_type": "SalaryType", "converted_salary": "ConvertedSalary",
    "currency_symbol": "CurrencySymbol", "communication_tools": "CommunicationTools",
    "language_worked_with": "LanguageWorkedWith",
    "language_desire_next_year": "LanguageDesireNextYear",
    "database_worked_with": "DatabaseWorkedWith",
    "platform_worked_with": "PlatformWorkedWith",
    "framework_worked_with": "FrameworkWorkedWith", "ide": "IDE",
    "operating_system": "OperatingSystem", "number_monitors": "NumberMonitors",
    "methodology": "Methodology", "version_control": "VersionControl",
    "hours_computer": "HoursComputer", "exercise": "Exercise", "gender": "Gender",
    "age": "Age", "dependents": "Dependents", "survey_too_long": "SurveyTooLong",
}

# Load metadata added when a file lands.
LOAD_COLUMNS = ["src_file", "src_line", "received_at"]
LINE_KEY = ["src_file", "src_line"]

# Questions whose answers are several choices joined by ';'.
MULTI_SELECT_COLUMNS = [
    "communication_tools", "language_worked_with", "language_desire_next_year",
    "database_worked_with", "platform_worked_with", "framework_worked_with", "ide",
    "methodology", "version_control", "gender", "dev_type",
]

# Questions with one answer per line (everything but ids, amounts and multi-selects).
SINGLE_CHOICE_COLUMNS = [
    c for c in SURVEY_COLUMNS
    if c not in ("respondent", "salary", "converted_salary") and c not in MULTI_SELECT_COLUMNS
]

# The seven job-satisfaction levels, from least to most satisfied.
SATISFACTION_LEVELS = [
    "Extremely dissatisfied", "Moderately dissatisfied", "Slightly dissatisfied",
    "Neither satisfied nor dissatisfied", "Slightly satisfied", "Moderately satisfied",
    "Extremely satisfied",
]

# Header-line tests used by the different reports: a line is a header when
# every listed column holds its title.
HEADER_COUNTRY_SALARY = ("country", "salary")
HEADER_COUNTRY_SALARY_TYPE = ("country", "salary", "salary_type")
HEADER_COUNTRY_DEV_TYPE = ("country", "dev_type")
HEADER_RESPONDENT_COUNTRY_SALARY = ("respondent", "country", "salary")

SURVEY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SURVEY_COLUMNS])

LANDED_SCHEMA = T.StructType(
    SURVEY_SCHEMA.fields
    + [
        T.StructField("src_file", T.StringType(), False),
        T.StructField("src_line", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)
