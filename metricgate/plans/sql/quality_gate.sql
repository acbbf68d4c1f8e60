SELECT * FROM quality WHERE severity = 'BLOCKING' AND NOT passed
