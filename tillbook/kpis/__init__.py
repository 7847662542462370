"""The dashboard's four KPIs: repeat customers, monthly trend, regional revenue and top spenders.

There are two calculation profiles, which agree on clean data and differ on dirty data:

===================== ============================= ================================
Aspect                files (from master tables)    warehouse
===================== ============================= ================================
Order total           maximum across its lines      taken from its last line
Order timestamp       latest across its lines       taken from its last line
Shared mobile number  attributed to every match     attributed to the highest id
Null amount           treated as 0                  ignored; an all-null sum is null
===================== ============================= ================================
"""
