-- with: payload_fields
SELECT payload_id, rec_no, dataset_code, area_id, publishTime, startTime, settlementDate,
       settlementPeriod, fuelType, value
FROM payload_fields
