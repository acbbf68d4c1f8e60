SELECT Month, Region, Department, RevenuePerOrder FROM fact
