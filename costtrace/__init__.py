"""costtrace: trace a school system's spending down to the students it serves.

The library is a set of DataFrame -> DataFrame functions in four stages:

1. payroll  - link payroll employees to registered teachers (by supplied ID or
               fuzzy name) and type every pay line (``operators.payroll``,
               ``operators.linkage``);
2. classes  - weight enrolments and spread each teacher's instructional pay
               over their classes (``operators.classes``);
3. expense  - give every ledger transaction a spending subcode and total the
               year x location x subcode matrix (``operators.expense``);
4. students - spread every subcode's money over eligible students and roll
               the costs up by category (``operators.students``).

``operators.audit`` returns the reconciliation and data-quality findings as
DataFrames, ``plans`` wires whole stages and multi-district runs together, and
``streaming`` keeps running totals over tables that arrive incrementally.
Every district and year is processed in one job; ``district_id`` is part of
every key.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
