"""A tiny, invented set of the six feeds with hand-derived results.

Every row here is made up for the tests.  Spaces inside fields matter and
an empty field is NULL.
"""

import datetime as dt

AS_OF = dt.date(2024, 6, 15)

FEEDS = {
    "crm_cust_info": """cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date
11,CU011,Old,Name,S,F,2020-01-01
11,CU011, Ann ,Lee , m ,f,2021-01-01
12,CU012,Bo,Kim,S,,2020-05-05
13,CU013,Cy,,x,M,2020-06-06
14,CU014,Di,Ray,M,F,2020-07-07
,CU999,No,Id,S,M,2020-01-01
""",
    "crm_prd_info": """prd_id,prd_key,prd_name,prd_cost,prd_line,prd_start_dt,prd_end_dt
20,BI-RB-R1,Racer,400,R,2021-01-01,2020-01-01
21,BI-RB-R1,Racer,500,r ,2022-01-01,
22,AC-HE-H1,Helmet,,S,2021-06-01,2021-07-01
23,CL-JE-J1,Jersey,100,,2023-01-01,
""",
    "crm_sales_details": """sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price
SO1,R1,11,20220131,2022-02-07,2022-02-12,3000,1,3000
SO2,R1,11,20230101,2023-01-08,2023-01-13,,3,3000
SO3,H1,12,20220310,2022-03-17,2022-03-22,101,3,
SO4,H1,12,20230301,2023-03-08,2023-03-13,-50,2,-20
SO5,H1,13,0,2023-03-10,2023-03-15,30,3,9.99
SO6,H1,13,20230315,2023-03-22,2023-03-27,20,2,0
SO7,XX,99,20230320,2023-03-27,2023-04-01,10,0,
""",
    "erp_cust_az12": """cid,bdate,gen
NASCU011,1994-12-31,Male
CU012,2999-01-01, female
NASCU013,2005-01-01,
""",
    "erp_loc_a101": """cid,cntry
CU-011,DE
CU-012, USA
CU-013,
""",
    "erp_px_cat_g1v2": """id,cat,subcat,maintenance
BI_RB,Bikes,Road,Yes
AC_HE,Accessories,Helmets,No
CL_JE,Clothing,Jerseys,No
""",
}


def write_csv_feeds(folder: str) -> None:
    for name, text in FEEDS.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as fh:
            fh.write(text)
