-- Every store on every date of the business window from its opening on.
SELECT * FROM node_days WHERE node_type = 'darkstore' AND business_date >= operational_since
